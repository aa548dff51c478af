SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, escolaridade_desc, total_pessoas,
       qtd_ficou_em_casa, qtd_reduziu_contato, qtd_vida_normal, qtd_trabalhou,
       qtd_remoto AS qtd_trabalho_remoto, qtd_sintomatico_trabalhando,
       pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal,
       coalesce((20000 * qtd_remoto + qtd_trabalhou) // nullif(2 * qtd_trabalhou, 0) / 100, 0)
           AS pct_trabalho_remoto,
       pct_sintomatico_trabalhando
FROM behaviour_cells

SELECT ano_mes, mes_desc, uf, nome_uf, regiao, total_pessoas,
       qtd_sintomaticos, qtd_dificuldade_respirar, qtd_procurou_saude, qtd_internados,
       qtd_plano_saude, qtd_trabalhou, qtd_remoto, qtd_bolsa_familia, qtd_auxilio,
       qtd_ficou_em_casa, idade_media,
       pct_sintomaticos, pct_dificuldade_respirar, pct_procurou_saude, pct_internados,
       pct_plano_saude, pct_trabalhou, pct_remoto, pct_bolsa_familia, pct_auxilio,
       pct_ficou_em_casa
FROM state_rates

SELECT ano_mes, mes_desc, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal,
       sum(20000 * qtd_sintomatico_trabalhando + total_pessoas) // sum(2 * total_pessoas) / 100
           AS pct_sintomatico_trabalhando
FROM behaviour_cells GROUP BY 1, 2, 3, 4, 5

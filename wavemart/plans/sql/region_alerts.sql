SELECT regiao, october / 100 AS pct_out, november / 100 AS pct_nov,
       (november - october) / 100 AS delta_pp,
       CASE WHEN november <= october THEN 'green'
            WHEN november < october + 30 THEN 'yellow'
            WHEN november >= october + 30 THEN 'red' END AS alerta
FROM (SELECT regiao,
             sum(20000 * qtd_sintomaticos + 1) FILTER (ano_mes = '202010')
                 // sum(2) FILTER (ano_mes = '202010') AS october,
             sum(20000 * qtd_sintomaticos + 1) FILTER (ano_mes = '202011')
                 // sum(2) FILTER (ano_mes = '202011') AS november
      FROM counted GROUP BY regiao)

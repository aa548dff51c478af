SELECT indicador,
       any_value(pct) FILTER (ano_mes = '202009') AS pct_set,
       any_value(pct) FILTER (ano_mes = '202010') AS pct_out,
       any_value(pct) FILTER (ano_mes = '202011') AS pct_nov,
       round(pct_nov - pct_set, 2) AS variacao_pp
FROM (VALUES ('trabalhou'), ('remoto'), ('auxilio'), ('bolsa_familia')) wanted(indicador)
LEFT JOIN (SELECT * FROM month_rates UNPIVOT (pct FOR name IN (COLUMNS('^pct_'))))
       ON name = 'pct_' || indicador
GROUP BY indicador

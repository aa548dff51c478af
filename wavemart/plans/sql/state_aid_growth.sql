SELECT uf, nome_uf, regiao,
       any_value(pct_auxilio) FILTER (ano_mes = '202009') AS pct_set,
       any_value(pct_auxilio) FILTER (ano_mes = '202011') AS pct_nov,
       round(pct_nov - pct_set, 2) AS delta_pp
FROM state_rates WHERE listed
GROUP BY uf, nome_uf, regiao ORDER BY delta_pp DESC NULLS LAST, uf

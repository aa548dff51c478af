SELECT ano_mes, regiao, count(*) AS sample_rows,
       sum(weight) ^ 2 / sum(weight ^ 2) AS effective_rows, name[5:] AS indicador,
       100 * avg(y) AS pct_unweighted, 100 * weighted_avg(y, weight) AS pct_weighted,
       pct_unweighted - pct_weighted AS bias_pp
FROM counted UNPIVOT (y FOR name IN (qtd_sintomaticos, qtd_trabalhou, qtd_auxilio))
WHERE weight IS NOT NULL
GROUP BY ano_mes, regiao, name

SELECT ano_mes, regiao, 100 * avg(qtd_sintomaticos) AS pct_sint,
       100 * avg(qtd_internados) AS pct_int
FROM counted GROUP BY ALL ORDER BY ano_mes, regiao

SELECT ano_mes, mes_desc, regiao, count(*) AS total_pessoas,
       count(*) FILTER (ill) AS qtd_sintomaticos,
       (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100 AS pct_sintomaticos
FROM people GROUP BY ano_mes, mes_desc, regiao ORDER BY ano_mes, regiao

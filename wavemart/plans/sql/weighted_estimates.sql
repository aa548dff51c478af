SELECT ano_mes, uf, count(*) AS sample_rows, sum(weight) AS est_pessoas,
       sum(weight * qtd_sintomaticos) AS est_sintomaticos,
       100 * sum(weight * COLUMNS('^qtd_(sintomaticos|trabalhou|auxilio)$')) / sum(weight)
           AS "pct_\1"
FROM counted WHERE weight IS NOT NULL GROUP BY ALL

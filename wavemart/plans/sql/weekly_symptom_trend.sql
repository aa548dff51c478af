SELECT *, (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100
              AS pct_sintomaticos,
       sum(20000 * qtd_sintomaticos + total_pessoas) OVER recent
           // sum(2 * total_pessoas) OVER recent / 100 AS pct_moving
FROM (SELECT regiao, ano_mes, v1012 AS semana, count(*) AS total_pessoas,
             count(*) FILTER (ill) AS qtd_sintomaticos
      FROM people WHERE v1012 BETWEEN 1 AND 4 GROUP BY ALL)
WINDOW recent AS (PARTITION BY regiao ORDER BY ano_mes, semana ROWS 3 PRECEDING)

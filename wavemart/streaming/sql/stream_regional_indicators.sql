SELECT ano_mes, regiao, count(*) AS total_pessoas, count(*) FILTER (ill) AS qtd_sintomaticos,
       count(*) FILTER (b002 = 1) AS qtd_procurou_saude,
       count(*) FILTER (b006 = 1) AS qtd_internados,
       (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100 AS pct_sintomaticos
FROM (SELECT DISTINCT record_no, ano_mes, regiao, ill, b002, b006 FROM people)
GROUP BY ano_mes, regiao

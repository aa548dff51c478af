SELECT faixa_etaria, count(*) AS total_pessoas, count(*) FILTER (ill) AS qtd_sintomaticos,
       (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100 AS pct_sintomaticos
FROM people GROUP BY faixa_etaria ORDER BY pct_sintomaticos DESC, faixa_etaria

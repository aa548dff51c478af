SELECT ano_mes, uf, sum(n)::BIGINT AS total_pessoas, count(*)::INTEGER AS bands,
       100 * sum(k) / sum(n) AS pct_crude,
       sum(100 * k / n * residents) / nullif(sum(residents), 0) AS pct_standardised
FROM (SELECT ano_mes, uf, faixa_etaria, count(*) AS n, count(*) FILTER (ill) AS k
      FROM people WHERE listed GROUP BY ALL)
LEFT JOIN (SELECT faixa_etaria, sum(habitantes) AS residents FROM population GROUP BY ALL)
    USING (faixa_etaria)
GROUP BY ALL

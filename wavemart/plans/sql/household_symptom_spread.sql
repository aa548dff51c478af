SELECT ano_mes, least(size, 6)::INTEGER AS size_class, count(*) AS households,
       count(*) FILTER (cases >= 1) AS with_case, count(*) FILTER (cases >= 2) AS with_several,
       sum(20000 * (cases - 1) + size - 1) FILTER (cases >= 1)
           // nullif(sum(2 * (size - 1)) FILTER (cases >= 1), 0) / 100 AS pct_secondary
FROM (SELECT ano_mes, count(DISTINCT record_no) AS size,
             count(DISTINCT record_no) FILTER (ill) AS cases
      FROM people WHERE upa || v1008 IS NOT NULL GROUP BY ano_mes, upa, v1008)
GROUP BY ALL

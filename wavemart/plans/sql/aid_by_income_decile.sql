WITH households AS (
    SELECT ano_mes, sum(if(c01012 > 0, c01012, 0)) / count(*) AS income,
           bool_or(e001 = 1) AS aid, bool_or(d0021 = 1) AS benefit
    FROM (SELECT DISTINCT record_no, ano_mes, upa, v1008, c01012, e001, d0021
          FROM people WHERE upa || v1008 IS NOT NULL)
    GROUP BY ano_mes, upa, v1008
)
SELECT ano_mes, decile::INTEGER AS decile, count(*) AS households, avg(income) AS mean_income,
       sum(if(aid, 20001, 1)) // sum(2) / 100 AS pct_auxilio,
       sum(if(benefit, 20001, 1)) // sum(2) / 100 AS pct_bolsa_familia
FROM (SELECT *, 1 + 10 * (rank() OVER (PARTITION BY ano_mes ORDER BY income) - 1)
                    // count(*) OVER (PARTITION BY ano_mes) AS decile
      FROM households)
GROUP BY ALL

WITH members AS (
    SELECT * FROM people WHERE upa IS NOT NULL AND v1008 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ano_mes, upa, v1008, a001, if(a001 IS NULL, record_no, 0)
                               ORDER BY record_no DESC) = 1
), homes AS (
    SELECT ano_mes, arg_min(regiao, record_no) AS regiao,
           [sum(greatest(c01012, 0)), max(greatest(d0013, 0)), max(greatest(d0023, 0)),
            max(greatest(d0033, 0)), max(greatest(d0043, 0)), max(greatest(d0053, 0)),
            max(greatest(d0063, 0)), max(greatest(d0073, 0))] AS amounts
    FROM members GROUP BY ano_mes, upa, v1008
), sources AS (
    SELECT ano_mes, regiao, list_sum(amounts) AS income, unnest(amounts) AS own,
           unnest(['c01012', 'd0013', 'd0023', 'd0033', 'd0043', 'd0053', 'd0063', 'd0073']) AS fonte
    FROM homes
)
SELECT ano_mes, regiao, fonte, count(*) AS households, count(*) FILTER (own > 0) AS receiving,
       count(*) FILTER (2 * own > income) AS dependent, sum(own)::BIGINT AS amount,
       ((20000 * sum(own) + sum(income)) // (2 * nullif(sum(income), 0))) / 100 AS pct_income
FROM sources GROUP BY ALL

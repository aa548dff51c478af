WITH long AS (
    SELECT ano_mes, name[5:] AS indicador, estrato, upa, weight, y,
           sum(weight) OVER month AS everyone, sum(weight * y) OVER month / everyone AS p
    FROM (SELECT * FROM counted WHERE weight IS NOT NULL AND estrato || upa IS NOT NULL)
    UNPIVOT (y FOR name IN (qtd_febre, qtd_procurou_saude, qtd_trabalhou, qtd_auxilio))
    WINDOW month AS (PARTITION BY ano_mes, name)
), units AS (
    SELECT ano_mes, indicador, estrato, upa, any_value(p) AS p,
           sum(weight * (y - p) / everyone) AS z
    FROM long GROUP BY ALL
), strata AS (
    SELECT ano_mes, indicador, estrato, any_value(p) AS p, count(*) AS n,
           coalesce(count(*) * var_samp(z), 0) AS variance
    FROM units GROUP BY ALL
)
SELECT ano_mes, indicador, sum(n)::BIGINT AS units, 100 * any_value(p) AS pct,
       100 * sqrt(sum(variance)) AS std_error
FROM strata GROUP BY ALL

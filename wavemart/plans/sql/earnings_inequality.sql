WITH levels AS (
    SELECT ano_mes, regiao, earnings, count(*) AS n
    FROM earners GROUP BY ano_mes, earnings, ROLLUP (regiao)
), gaps AS (
    SELECT a.ano_mes, a.regiao, sum(abs(a.earnings - b.earnings)::HUGEINT * a.n * b.n) AS gaps
    FROM levels a JOIN levels b ON a.ano_mes = b.ano_mes AND a.regiao IS NOT DISTINCT FROM b.regiao
    GROUP BY ALL
)
SELECT l.ano_mes, l.regiao, sum(n)::BIGINT AS workers, sum(n * earnings)::BIGINT AS total_earnings,
       any_value(gaps) / (2 * sum(n) * sum(n * earnings)) AS gini
FROM levels l JOIN gaps g ON l.ano_mes = g.ano_mes AND l.regiao IS NOT DISTINCT FROM g.regiao
GROUP BY l.ano_mes, l.regiao

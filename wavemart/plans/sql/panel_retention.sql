WITH present AS (
    SELECT DISTINCT upa, v1008, ano_mes FROM survey_raw WHERE upa || v1008 IS NOT NULL
), visits AS (
    SELECT ano_mes, min(ano_mes) OVER household AS cohort, count(*) OVER household AS seen
    FROM present WINDOW household AS (PARTITION BY upa, v1008 ORDER BY ano_mes)
), followed AS (
    SELECT *, (SELECT count(DISTINCT p.ano_mes) FROM present p
               WHERE p.ano_mes BETWEEN v.cohort AND v.ano_mes) AS months
    FROM visits v
)
SELECT *, (20000 * households + first(households) OVER entry)
              // (2 * first(households) OVER entry) / 100 AS pct_retained
FROM (SELECT cohort, ano_mes, count(*) AS households, count(*) FILTER (seen = months) AS unbroken
      FROM followed GROUP BY ALL)
WINDOW entry AS (PARTITION BY cohort ORDER BY ano_mes)

SELECT 'raw' AS layer, ano_mes, count(*) AS row_count, count(DISTINCT ano_mes) AS months
FROM survey_raw GROUP BY ROLLUP (ano_mes)
UNION ALL
SELECT 'conformed', ano_mes, count(*), count(DISTINCT ano_mes) FROM people GROUP BY ROLLUP (ano_mes)

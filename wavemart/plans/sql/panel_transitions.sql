WITH visits AS (
    SELECT upa, v1008, a001, ano_mes, ill AS sintomaticos, (c001 = 1) IS TRUE AS trabalhou,
           (e001 = 1) IS TRUE AS auxilio
    FROM people WHERE upa || v1008 || a001 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upa, v1008, a001, ano_mes ORDER BY record_no DESC) = 1
), pairs AS (
    SELECT indicador, lag(ano_mes) OVER person AS from_month, ano_mes AS to_month,
           lag(state) OVER person AS from_state, state AS to_state
    FROM visits UNPIVOT (state FOR indicador IN (sintomaticos, trabalhou, auxilio))
    WINDOW person AS (PARTITION BY upa, v1008, a001, indicador ORDER BY ano_mes)
)
SELECT *, (20000 * persons + sum(persons) OVER start) // (2 * sum(persons) OVER start) / 100 AS pct
FROM (SELECT *, count(*) AS persons FROM pairs WHERE from_month IS NOT NULL GROUP BY ALL)
WINDOW start AS (PARTITION BY indicador, from_month, to_month, from_state)

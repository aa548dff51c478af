WITH sides AS (
    SELECT DISTINCT FALSE AS after, record_no, ano_mes, uf, a002, b0011, b0012, b0013, b0014, b00111
    FROM survey_raw
    UNION ALL
    SELECT TRUE, record_no, ano_mes, uf, a002, b0011, b0012, b0013, b0014, b00111
    FROM merged_records
), typed AS (
    SELECT after, ano_mes,
           TRY_CAST(regexp_extract(COLUMNS('^(uf|a002|b001)'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    FROM sides
)
SELECT ano_mes, uf, count(*) FILTER (NOT after) AS total_before,
       count(*) FILTER (after) AS total_after,
       count(*) FILTER (NOT after AND 1 IN (b0011, b0012, b0013, b0014, b00111))
           AS sintomaticos_before,
       count(*) FILTER (after AND 1 IN (b0011, b0012, b0013, b0014, b00111)) AS sintomaticos_after
FROM typed WHERE a002 >= 0 GROUP BY ALL

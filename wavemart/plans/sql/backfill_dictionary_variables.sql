WITH answers AS (
    SELECT ano_mes, variable, regexp_full_match(b006, ' *\+?0*1 *') AS hospitalised,
           TRY_CAST(regexp_extract(answer, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS code
    FROM survey_raw UNPIVOT INCLUDE NULLS (answer FOR variable IN (COLUMNS(* EXCLUDE (
        record_no, ano_mes, uf, v1013, v1022, a002, a003, a004, a005, b0011, b0012, b0013, b0014,
        b00111, b002, b006, b011, b005, c001, c011a, d0021, e001))))
    WHERE TRY_CAST(regexp_extract(a002, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) >= 0
      AND variable IN (SELECT variable FROM questions)
)
SELECT ano_mes, variable, code,
       if(variable IN (SELECT variable FROM question_codes), coalesce(listed, 'Não aplicável'), NULL)
           AS label,
       qtd, qtd_internados
FROM (SELECT ano_mes, variable, code, count(*) AS qtd, count(*) FILTER (hospitalised) AS qtd_internados
      FROM answers GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT variable, code, label AS listed FROM question_codes) USING (variable, code)

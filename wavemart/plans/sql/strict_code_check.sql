SELECT ano_mes, variable, value, count(*) AS occurrences, min(record_no) AS first_record_no
FROM survey_raw UNPIVOT (value FOR variable IN (
    uf, v1013, v1022, a002, a003, a004, a005, b0011, b0012, b0013, b0014, b00111, b002, b006, b011,
    b005, c001, c011a, d0021, e001))
WHERE trim(value, ' ') <> ''
  AND TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL
GROUP BY ALL

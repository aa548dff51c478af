-- Every delivered record with its malformed variables; a file without records has one row of nulls.
SELECT file_id, ano_mes, age, line_id,
       list_has_all(names, variables) AS has_all_variables,
       TRY_CAST(regexp_extract(fields[list_position(names, 'a002')], '^ *([+-]?[0-9]+) *$', 1)
                AS INTEGER) >= 0 AS is_valid,
       [answer
        FOR answer IN [{variable: name, value: fields[list_position(names, name)]} FOR name IN variables]
        IF trim(answer.value, ' ') <> ''
           AND TRY_CAST(regexp_extract(answer.value, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL]
       AS malformed
FROM (SELECT *, ['uf', 'v1013', 'v1022', 'a002', 'a003', 'a004', 'a005', 'b0011', 'b0012', 'b0013',
                 'b0014', 'b00111', 'b002', 'b006', 'b011', 'b005', 'c001', 'c011a', 'd0021', 'e001']
                AS variables
      FROM wave_headers)
LEFT JOIN (SELECT file_id, line_id, fields FROM wave_records) USING (file_id)

-- Each delivered file's records, and what the accepted ones answered.
SELECT file_id, ano_mes, age,
       count(codes) AS raw_rows,
       count(*) FILTER (codes[1] >= 0) AS accepted,
       count(*) FILTER (codes[1] >= 0 AND list_contains(codes[2:6], 1)) AS qtd_sintomaticos,
       count(*) FILTER (codes[1] >= 0 AND codes[7] = 1) AS qtd_trabalhou,
       count(*) FILTER (codes[1] >= 0 AND codes[8] = 1) AS qtd_auxilio
FROM wave_headers
LEFT JOIN (
    SELECT file_id,
           [TRY_CAST(regexp_extract(fields[list_position(names, name)],
                                    '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
            FOR name IN ['a002', 'b0011', 'b0012', 'b0013', 'b0014', 'b00111', 'c001', 'e001']]
           AS codes
    FROM wave_records
) USING (file_id)
GROUP BY ALL

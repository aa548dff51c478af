-- The lines that are not blank, split into fields; an empty field is null.
SELECT file_id, ano_mes, age, line_id, line, names,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM wave_lines JOIN wave_headers USING (file_id)
WHERE trim(line, ' ') <> ''

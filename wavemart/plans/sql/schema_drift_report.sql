WITH grid AS (
    SELECT file_id, ano_mes, column_name, list_position(names, column_name) AS position
    FROM wave_headers, (SELECT DISTINCT unnest(names) AS column_name FROM wave_headers)
)
SELECT file_id, grid.ano_mes, column_name, position::INTEGER AS position,
       count(fields[position]) AS filled,
       bool_and(position IS NOT NULL) OVER (PARTITION BY column_name) AS in_all_files
FROM grid LEFT JOIN wave_records USING (file_id)
GROUP BY file_id, grid.ano_mes, column_name, position

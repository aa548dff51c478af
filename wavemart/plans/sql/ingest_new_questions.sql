WITH held AS (
    SELECT file_id, h.ano_mes, len(list_distinct(h.names)) AS width, count(line) AS records,
           coalesce(sum(list_count(
               [fields[list_position(h.names, name)] FOR name IN list_distinct(h.names)])), 0) AS answers
    FROM wave_headers h LEFT JOIN wave_records USING (file_id) GROUP BY ALL
), first_seen AS (
    SELECT name, min(file_id) AS file_id
    FROM (SELECT file_id, unnest(names) AS name FROM wave_headers) GROUP BY name
), stored AS (
    SELECT f.file_id, arg_max(records, h.file_id) AS records, arg_max(answers, h.file_id) AS answers
    FROM wave_files f JOIN held h ON h.file_id <= f.file_id GROUP BY f.file_id, h.ano_mes
)
SELECT f.file_id, f.ano_mes, header IS NOT NULL AS loaded,
       coalesce(h.records, 0) AS file_rows, coalesce(h.width, 0)::INTEGER AS file_columns,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM first_seen n
        WHERE n.file_id = f.file_id) AS new_columns,
       (SELECT coalesce(sum(records), 0)::BIGINT FROM stored s WHERE s.file_id = f.file_id) AS table_rows,
       (SELECT count(*)::INTEGER FROM first_seen n WHERE n.file_id <= f.file_id) AS table_columns,
       (SELECT coalesce(sum(answers), 0)::BIGINT FROM stored s WHERE s.file_id = f.file_id) AS table_values
FROM wave_files f LEFT JOIN held h USING (file_id)

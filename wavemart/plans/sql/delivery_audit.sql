SELECT file_id, f.ano_mes,
       CASE WHEN h.age = 0 THEN 'current' WHEN h.age > 0 THEN 'superseded' ELSE 'missing' END
           AS status,
       len(h.names)::INTEGER AS header_fields,
       if(h.age IS NULL, 0, coalesce(landed, 0)) AS line_count,
       line_count - coalesce(records, 0) AS blank_lines,
       coalesce(short, 0) AS short_lines, coalesce(long, 0) AS long_lines,
       coalesce(records - texts, 0) AS repeated_lines
FROM wave_files f
LEFT JOIN wave_headers h USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS landed FROM wave_lines GROUP BY file_id) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS records, count(DISTINCT line) AS texts,
                  count(*) FILTER (len(fields) < len(names)) AS short,
                  count(*) FILTER (len(fields) > len(names)) AS long
           FROM wave_records GROUP BY file_id) USING (file_id)

SELECT ano_mes, file_id, variable, value, count(*) AS records, min(line_id) AS first_record_no
FROM (SELECT ano_mes, file_id, line_id, unnest(malformed, max_depth := 2)
      FROM wave_faults WHERE age = 0 AND has_all_variables)
GROUP BY ALL

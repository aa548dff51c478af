SELECT ano_mes, lower(name) AS column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, max(length(value))::INTEGER AS max_length
FROM survey_raw UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (record_no, ano_mes))))
GROUP BY ALL

SELECT ano_mes, age = 1 AS rolled_back, file_id, raw_rows, 0::BIGINT AS quarantined,
       accepted AS conformed_rows, accepted AS total_pessoas
FROM wave_counts
WHERE age <= 1
QUALIFY age = max(age) OVER (PARTITION BY ano_mes)

SELECT ano_mes, file_id, count(*) OVER (PARTITION BY ano_mes) AS deliveries, raw_rows,
       accepted AS total_pessoas, qtd_sintomaticos, qtd_trabalhou
FROM wave_counts
QUALIFY age = 0

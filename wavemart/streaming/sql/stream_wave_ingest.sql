SELECT file_id, ano_mes, raw_rows, raw_rows - accepted AS rejected, accepted, qtd_sintomaticos
FROM wave_counts WHERE raw_rows > 0

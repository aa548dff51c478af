SELECT ano_mes, total_pessoas AS total, qtd_febre AS febre FROM month_rates ORDER BY ano_mes

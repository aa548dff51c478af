SELECT ano_mes, mes_desc, pct_plano_saude FROM month_rates ORDER BY ano_mes

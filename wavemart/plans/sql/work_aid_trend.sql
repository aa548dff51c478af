SELECT ano_mes, mes_desc, pct_trabalhou, pct_auxilio, pct_bolsa_familia
FROM month_rates ORDER BY ano_mes

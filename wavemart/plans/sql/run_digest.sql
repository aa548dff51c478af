SELECT mes_desc, total_pessoas, pct_sintomaticos, pct_trabalhou, pct_auxilio
FROM month_rates ORDER BY ano_mes

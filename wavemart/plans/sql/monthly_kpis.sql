SELECT ano_mes, mes_desc, total_pessoas, pct_sintomaticos, pct_internados,
       taxa_internacao_sintomaticos, COLUMNS('^pct_(procurou_saude|trabalhou|auxilio)$')
FROM month_rates ORDER BY ano_mes

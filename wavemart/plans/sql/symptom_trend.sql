SELECT ano_mes, mes_desc, total_pessoas, pct_sintomaticos,
       COLUMNS('^pct_(febre|tosse|dor|dificuldade|perda|internados)'), taxa_internacao_sintomaticos
FROM month_rates ORDER BY ano_mes

SELECT mes_desc, pct_sintomaticos, COLUMNS('^pct_(febre|tosse|dificuldade|perda)'),
       taxa_internacao_sintomaticos
FROM month_rates ORDER BY ano_mes

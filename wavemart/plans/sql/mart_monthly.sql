SELECT * EXCLUDE (qtd_sintomatico_trabalhando, pct_sintomatico_trabalhando) FROM month_rates

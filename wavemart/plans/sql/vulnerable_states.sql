SELECT uf, nome_uf, regiao, pct_plano_saude, pct_sintomaticos, pct_auxilio
FROM state_rates WHERE listed AND ano_mes = '202011'
ORDER BY pct_plano_saude, uf LIMIT 8

SELECT row_number() OVER (ORDER BY pct_sintomaticos DESC, uf)::INTEGER AS posicao,
       uf, nome_uf, regiao, pct_sintomaticos
FROM state_rates WHERE listed AND ano_mes = '202011'
ORDER BY posicao LIMIT 10

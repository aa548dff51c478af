SELECT nome_uf, regiao, sum(20000 * qtd_sintomaticos + 1) // sum(2) / 100 AS pct_sintomaticos
FROM counted WHERE ano_mes = '202011'
GROUP BY ALL ORDER BY pct_sintomaticos DESC, nome_uf

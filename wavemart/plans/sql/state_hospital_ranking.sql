SELECT nome_uf, regiao, sum(200000 * qtd_internados + 1) // sum(2) / 1000 AS pct_internados
FROM counted WHERE ano_mes = '202011'
GROUP BY ALL ORDER BY pct_internados DESC, nome_uf

SELECT ano_mes, regiao, faixa_etaria, sexo_desc, count(*) AS total_pessoas,
       count(*) FILTER (ill) AS qtd_sintomaticos, count(*) FILTER (b006 = 1) AS qtd_internados,
       count(*) FILTER (c001 = 1) AS qtd_trabalhou, count(*) FILTER (e001 = 1) AS qtd_auxilio,
       (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100 AS pct_sintomaticos
FROM people GROUP BY CUBE (ano_mes, regiao, faixa_etaria, sexo_desc) HAVING count(*) > 0

SELECT ano_mes, regiao, count(*) AS total_pessoas,
       count(*) FILTER (b008 = 1) AS qtd_testados,
       count(*) FILTER (b008 = 1 AND list_has_any([b009b, b009d, b009f], [1, 2]))
           AS qtd_com_resultado,
       count(*) FILTER (b008 = 1 AND 1 IN (b009b, b009d, b009f)) AS qtd_positivos,
       (20000 * qtd_testados + total_pessoas) // (2 * total_pessoas) / 100 AS pct_testados,
       (20000 * qtd_positivos + qtd_com_resultado) // nullif(2 * qtd_com_resultado, 0) / 100
           AS pct_positividade,
       sum(if(b008 = 1, 20001, 1)) FILTER (ill) // sum(2) FILTER (ill) / 100
           AS pct_testados_entre_sintomaticos
FROM people GROUP BY ano_mes, regiao

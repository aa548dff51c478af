SELECT ano_mes, name[:-6] AS dimensao, categoria, count(*) AS total_pessoas,
       count(*) FILTER (ill) AS qtd_sintomaticos,
       (20000 * qtd_sintomaticos + total_pessoas) // (2 * total_pessoas) / 100 AS pct_sintomaticos
FROM people UNPIVOT (categoria FOR name IN (escolaridade_desc, cor_raca_desc, tipo_area_desc))
GROUP BY ano_mes, name, categoria

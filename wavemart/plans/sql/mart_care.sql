SELECT *, (20000 * COLUMNS('^qtd_(.*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1",
       coalesce((20000 * qtd_internado + qtd_sintomaticos) // nullif(2 * qtd_sintomaticos, 0)
                / 100, 0) AS taxa_internacao_sintomaticos
FROM (SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, count(*) AS total_pessoas,
             count(*) FILTER (b002 = 1) AS qtd_procurou_saude,
             count(*) FILTER (b006 = 1) AS qtd_internado,
             count(*) FILTER (b011 = 1) AS qtd_plano_saude,
             count(*) FILTER (ill) AS qtd_sintomaticos
      FROM people GROUP BY ALL)

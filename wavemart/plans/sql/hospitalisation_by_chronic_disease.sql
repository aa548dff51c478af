SELECT *, (20000 * COLUMNS('^qtd_([pi].*)') + qtd_sintomaticos) // (2 * qtd_sintomaticos) / 100
              AS "pct_\1"
FROM (SELECT faixa_etaria,
             least(len([answer FOR answer IN [b0101, b0102, b0103, b0104, b0105, b0106]
                        IF answer = 1]), 2)::INTEGER AS diseases,
             count(*) AS qtd_sintomaticos, count(*) FILTER (b002 = 1) AS qtd_procurou_saude,
             count(*) FILTER (b006 = 1) AS qtd_internados
      FROM people WHERE ill GROUP BY ALL)

SELECT *, (20000 * COLUMNS('^qtd_(.*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1"
FROM (SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, count(*) AS total_pessoas,
             sum(COLUMNS('^qtd_(febre|tosse|dor|dificuldade|perda)'))::BIGINT,
             count(*) FILTER (ill) AS qtd_pelo_menos_1_sintoma
      FROM counted GROUP BY ALL)

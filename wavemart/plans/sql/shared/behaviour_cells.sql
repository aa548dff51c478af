-- Every count and rate by month, age band, sex, region and schooling.
SELECT *,
       (20000 * COLUMNS('^qtd_(.*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1"
FROM (SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, regiao, escolaridade_desc,
             count(*) AS total_pessoas, sum(COLUMNS('^qtd_'))::BIGINT
      FROM counted GROUP BY ALL)

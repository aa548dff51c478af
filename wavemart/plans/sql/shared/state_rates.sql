-- Every count and rate by month and state code.
SELECT *,
       (20000 * COLUMNS('^qtd_(.*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1"
FROM (SELECT ano_mes, mes_desc, uf, nome_uf, regiao, listed, count(*) AS total_pessoas,
             sum(COLUMNS('^qtd_'))::BIGINT,
             (20 * sum(a002) + count(*)) // (2 * count(*)) / 10 AS idade_media
      FROM counted GROUP BY ALL)

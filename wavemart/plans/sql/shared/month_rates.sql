-- Every count and rate by month. (20000 k + n) // (2 n) is 100 k / n in hundredths, half up.
SELECT *,
       (20000 * COLUMNS('^qtd_(.*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1",
       coalesce((20000 * qtd_internados + qtd_sintomaticos) // nullif(2 * qtd_sintomaticos, 0)
                / 100, 0) AS taxa_internacao_sintomaticos
FROM (SELECT ano_mes, mes_desc, count(*) AS total_pessoas, sum(COLUMNS('^qtd_'))::BIGINT,
             (20 * sum(a002) + count(*)) // (2 * count(*)) / 10 AS idade_media
      FROM counted GROUP BY ALL)

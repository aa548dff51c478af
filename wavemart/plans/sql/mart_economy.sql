SELECT *,
       (20000 * qtd_trabalhou + total_pessoas) // (2 * total_pessoas) / 100 AS pct_trabalhou,
       coalesce((20000 * qtd_trabalho_remoto + qtd_trabalhou) // nullif(2 * qtd_trabalhou, 0)
                / 100, 0) AS pct_trabalho_remoto,
       (20000 * COLUMNS('^qtd_([bas].*)') + total_pessoas) // (2 * total_pessoas) / 100 AS "pct_\1"
FROM (SELECT ano_mes, mes_desc, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc,
             count(*) AS total_pessoas,
             count(*) FILTER (c001 = 1) AS qtd_trabalhou,
             count(*) FILTER (c011a = 1) AS qtd_trabalho_remoto,
             count(*) FILTER (d0021 = 1) AS qtd_bolsa_familia,
             count(*) FILTER (e001 = 1) AS qtd_auxilio_emergencial,
             count(*) FILTER (ill) AS qtd_sintomaticos
      FROM people GROUP BY ALL)

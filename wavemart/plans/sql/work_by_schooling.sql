SELECT escolaridade_desc, count(*) AS total_pessoas,
       sum(20000 * qtd_trabalhou + 1) // sum(2) / 100 AS pct_trabalhou,
       sum(20000 * qtd_remoto + qtd_trabalhou) // nullif(sum(2 * qtd_trabalhou), 0) / 100
           AS pct_remoto_entre_ocupados,
       sum(20000 * qtd_auxilio + 1) // sum(2) / 100 AS pct_auxilio
FROM counted GROUP BY ALL ORDER BY pct_trabalhou DESC, escolaridade_desc

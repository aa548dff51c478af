WITH readings AS (
    SELECT 'in_use' AS profile, ano_mes, weight, c001, c011a = 1 AS remoto,
           b006 = 1 AS is_internados, b011 = 1 AS is_plano_saude, b005 = 1 AS is_ficou_em_casa,
           d0021 = 1 AS is_bolsa_familia, e001 = 1 AS is_auxilio
    FROM people
    UNION ALL
    SELECT 'documented', ano_mes, weight, c001, c013 = 1,
           b005 = 1, b007 = 1, f001 = 1, e001 = 1, 1 IN (e0021, e0022, e0023, e0024)
    FROM people
)
SELECT profile, access, ano_mes, count(*) AS total_pessoas,
       (20000 * sum(if(COLUMNS('^is_(.*)'), 1, 0)) + count(*)) // (2 * count(*)) / 100 AS "pct_\1",
       (20000 * count(*) FILTER (c001 = 1 AND remoto) + count(*) FILTER (c001 = 1))
           // nullif(2 * count(*) FILTER (c001 = 1), 0) / 100 AS pct_remoto_entre_ocupados,
       100 * sum(if(is_auxilio, weight, 0)) / sum(weight) AS pct_auxilio_weighted
FROM readings, (VALUES ('folder'), ('database')) accesses(access)
GROUP BY profile, access, ano_mes

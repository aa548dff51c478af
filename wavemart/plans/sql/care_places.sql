SELECT ano_mes, (b011 = 1) IS TRUE AS com_plano, "local", count(*) AS base,
       count(*) FILTER (answer = 1) AS qtd, (20000 * qtd + base) // (2 * base) / 100 AS pct
FROM people UNPIVOT INCLUDE NULLS (answer FOR "local" IN (
    b0041 AS 'Posto de saúde', b0042 AS 'Pronto-socorro público', b0043 AS 'Hospital público',
    b0044 AS 'Consultório privado', b0045 AS 'Pronto-socorro privado', b0046 AS 'Hospital privado'))
WHERE b002 = 1
GROUP BY 1, 2, 3

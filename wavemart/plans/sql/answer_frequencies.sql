SELECT ano_mes, variable, code, label, qtd,
       (20000 * qtd + sum(qtd) OVER question) // (2 * sum(qtd) OVER question) / 100 AS pct
FROM (SELECT ano_mes, variable, code, count(*) AS qtd
      FROM people UNPIVOT INCLUDE NULLS (code FOR variable IN (
          v1022, a003, a004, a005, b0011, b0012, b0013, b0014, b00111, b002, b006, b011, b005,
          c001, c011a, d0021, e001))
      GROUP BY ALL)
LEFT JOIN codebook USING (variable, code)
WINDOW question AS (PARTITION BY ano_mes, variable)

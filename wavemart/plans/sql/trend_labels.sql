SELECT indicador,
       any_value(pct) FILTER (ano_mes = '202009') AS pct_set,
       any_value(pct) FILTER (ano_mes = '202010') AS pct_out,
       any_value(pct) FILTER (ano_mes = '202011') AS pct_nov,
       round(pct_nov - pct_out, 2) AS delta_pp,
       CASE WHEN abs((100 * delta_pp)::INTEGER) <= 5 THEN 'Estável'
            WHEN delta_pp > 0 THEN 'Retomada'
            WHEN delta_pp < 0 THEN 'Queda' END AS tendencia
FROM (VALUES ('febre'), ('tosse'), ('dor_garganta'), ('dificuldade_respirar'),
             ('perda_cheiro_sabor'), ('sintomaticos')) wanted(indicador)
LEFT JOIN (SELECT * FROM month_rates UNPIVOT (pct FOR name IN (COLUMNS('^pct_'))))
       ON name = 'pct_' || indicador
GROUP BY indicador

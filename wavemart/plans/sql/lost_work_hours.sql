SELECT ano_mes, escolaridade_desc, ill AS sintomatico, count(*) AS ocupados,
       count(*) FILTER (c009 = 0) AS afastados, sum(c008)::BIGINT AS horas_habituais,
       sum(c008 - least(c008, c009))::BIGINT AS horas_perdidas,
       (20000 * horas_perdidas + horas_habituais) // (2 * horas_habituais) / 100
           AS pct_horas_perdidas
FROM people WHERE c008 > 0 AND c009 >= 0 AND greatest(c008, c009) <= 168
GROUP BY 1, 2, 3

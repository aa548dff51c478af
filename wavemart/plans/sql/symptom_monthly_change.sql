SELECT ano_mes, mes_desc, now / 100 AS pct_sintomaticos, before / 100 AS pct_mes_anterior,
       (now - before) / 100 AS delta_pp,
       sign(now - before) * ((20000 * abs(now - before) + before) // nullif(2 * before, 0)) / 100
           AS variacao_pct
FROM (SELECT *, (pct_sintomaticos * 100)::BIGINT AS now,
             lag((pct_sintomaticos * 100)::BIGINT) OVER (ORDER BY ano_mes) AS before
      FROM month_rates)
ORDER BY ano_mes

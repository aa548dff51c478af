SELECT ano_mes, mes_desc, pct_ficou_em_casa, pct_reduziu_contato, pct_vida_normal,
       pct_sintomatico_trabalhando,
       sign(now - before) * ((20000 * abs(now - before) + before) // nullif(2 * before, 0)) / 100
           AS variacao_pct
FROM (SELECT *, (pct_sintomatico_trabalhando * 100)::BIGINT AS now,
             lag((pct_sintomatico_trabalhando * 100)::BIGINT) OVER (ORDER BY ano_mes) AS before
      FROM month_rates)
ORDER BY ano_mes

WITH long AS (
    SELECT uf, ano_mes, name[5:] AS indicador, pct, (pct * 100)::BIGINT AS now
    FROM (SELECT * FROM state_rates WHERE listed)
    UNPIVOT (pct FOR name IN (pct_sintomaticos, pct_procurou_saude, pct_trabalhou, pct_auxilio))
)
SELECT uf, ano_mes, indicador, pct, mes_anterior, (now - before) / 100 AS delta_pp,
       sign(now - before) * ((20000 * abs(now - before) + before) // nullif(2 * before, 0)) / 100
           AS variacao_pct
FROM (SELECT *, lag(ano_mes) OVER months AS mes_anterior, lag(now) OVER months AS before
      FROM long WINDOW months AS (PARTITION BY uf, indicador ORDER BY ano_mes))

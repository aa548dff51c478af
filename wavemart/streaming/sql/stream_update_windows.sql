SELECT made::DATE - back::INTEGER AS window_start, coalesce(regiao, 'Não informado') AS regiao,
       count(*) AS updates,
       count(*) FILTER (1 IN (b0011, b0012, b0013, b0014, b00111)) AS qtd_sintomaticos,
       count(*) FILTER (received > made + INTERVAL 24 HOURS) AS late_updates
FROM (SELECT DISTINCT update_id, make_timestamp(epoch_us(revised_at)) AS made,
             make_timestamp(epoch_us(received_at)) AS received,
             TRY_CAST(regexp_extract(COLUMNS('^(uf|b001)'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
      FROM survey_updates WHERE op <> 'delete')
LEFT JOIN states USING (uf), range(7) days(back)
GROUP BY ALL

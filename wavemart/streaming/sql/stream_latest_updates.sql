SELECT record_no, update_id, revised_at, ano_mes, deleted,
       if(deleted, NULL, a002) AS idade,
       if(deleted, NULL, (1 IN (b0011, b0012, b0013, b0014, b00111)) IS TRUE) AS sintomatico,
       versions
FROM (SELECT record_no, update_id, revised_at, ano_mes, op = 'delete' AS deleted,
             TRY_CAST(regexp_extract(COLUMNS('^(a002|b001)'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
      FROM latest_updates)
JOIN (SELECT record_no, count(DISTINCT update_id) AS versions FROM survey_updates GROUP BY ALL)
    USING (record_no)

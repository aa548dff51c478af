-- The records after all updates.
SELECT record_no, update_id, ano_mes, upa, v1008, a001, uf, v1013, v1022, a002, a003, a004, a005,
       b0011, b0012, b0013, b0014, b00111, b002, b006, b011, b005, c001, c011a, d0021, e001
FROM (SELECT * FROM latest_updates WHERE op <> 'delete'
      UNION ALL BY NAME
      SELECT DISTINCT * FROM survey_raw
      WHERE record_no NOT IN (SELECT record_no FROM survey_updates))

SELECT ano_mes,
       row_number() OVER (PARTITION BY ano_mes ORDER BY record_no)::INTEGER AS posicao,
       * EXCLUDE (ano_mes)
FROM survey_raw
QUALIFY posicao <= 100

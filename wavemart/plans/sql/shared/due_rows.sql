-- The rows that each layer, mart and export of a lake should hold, by month.
SELECT 'sor_survey' AS tabela, ano_mes, count(*) AS due FROM survey_raw GROUP BY ano_mes
UNION ALL
SELECT 'sot_survey', ano_mes, count(*) FROM people GROUP BY ano_mes
UNION ALL
SELECT 'cells', ano_mes,
       count(DISTINCT [uf::VARCHAR, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc])
FROM people GROUP BY ano_mes
UNION ALL
SELECT unnest([tabela, tabela || '.csv']), ano_mes, count(DISTINCT cell)
FROM mart_cells GROUP BY tabela, ano_mes

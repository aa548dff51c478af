SELECT max(record_no) AS record_no, ano_mes, upa, v1008, a001, count(*) AS source_rows,
       count(DISTINCT record_no) AS interviews
FROM survey_raw WHERE upa || v1008 || a001 IS NOT NULL GROUP BY ano_mes, upa, v1008, a001
UNION ALL
SELECT record_no, ano_mes, upa, v1008, a001, count(*), 1
FROM survey_raw WHERE upa || v1008 || a001 IS NULL GROUP BY record_no, ano_mes, upa, v1008, a001

WITH questions AS (
    SELECT list(column_name) AS questions FROM (DESCRIBE survey_raw)
    WHERE column_name NOT IN ('record_no', 'ano_mes')
), compared AS (
    SELECT ano_mes, age, fields[list_position(names, 'upa')] AS upa,
           fields[list_position(names, 'v1008')] AS v1008,
           fields[list_position(names, 'a001')] AS a001,
           [fields[list_position(names, question)] FOR question IN questions] AS answers
    FROM wave_records, questions
    WHERE age <= 1 AND ano_mes IN (SELECT ano_mes FROM wave_headers WHERE age = 1)
)
SELECT ano_mes, upa, v1008, a001,
       CASE WHEN min(age) = 1 THEN 'removed' WHEN max(age) = 0 THEN 'added' ELSE 'changed' END
           AS change,
       count(*) FILTER (age = 1) AS old_rows, count(*) FILTER (age = 0) AS new_rows
FROM compared GROUP BY ALL
HAVING list_sort(list(answers) FILTER (age = 1))
       IS DISTINCT FROM list_sort(list(answers) FILTER (age = 0))

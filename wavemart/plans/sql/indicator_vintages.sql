WITH changes AS (
    SELECT record_no, ano_mes, op, revised_at, update_id,
           make_timestamp(epoch_us(received_at))::DATE AS arrived,
           TRY_CAST(regexp_extract(COLUMNS('^(a002|b001[1-4]|b00111)$'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    FROM survey_updates
), days AS (
    SELECT DISTINCT arrived AS vintage FROM changes
), known AS (
    SELECT * FROM changes
    UNION ALL BY NAME
    SELECT record_no, ano_mes, 'raw' AS op, a002, b0011, b0012, b0013, b0014, b00111 FROM coded
), standing AS (
    SELECT * FROM days JOIN known ON coalesce(arrived <= vintage, TRUE)
    QUALIFY row_number() OVER (PARTITION BY vintage, record_no
                               ORDER BY revised_at DESC NULLS LAST, update_id DESC) = 1
), figures AS (
    SELECT vintage, ano_mes, count(record_no) AS total_pessoas,
           count(*) FILTER (1 IN (b0011, b0012, b0013, b0014, b00111)) AS qtd_sintomaticos
    FROM (SELECT * FROM days, (SELECT DISTINCT ano_mes FROM known))
    LEFT JOIN (SELECT * FROM standing WHERE op <> 'delete' AND a002 >= 0) USING (vintage, ano_mes)
    GROUP BY ALL
)
SELECT *, ((20000 * qtd_sintomaticos + total_pessoas) // (2 * nullif(total_pessoas, 0))) / 100
          AS pct_sintomaticos
FROM figures

WITH pairs AS (
    SELECT own.ano_mes, own.file_id, other.file_id AS baseline_id,
           other.ano_mes = own.ano_mes AS same_month
    FROM wave_headers own
    JOIN wave_headers other ON other.file_id < own.file_id AND other.ano_mes <= own.ano_mes
    QUALIFY row_number() OVER (PARTITION BY own.file_id
                               ORDER BY other.ano_mes DESC, other.file_id DESC) = 1
), answers AS (
    SELECT file_id AS answered_in, variable,
           TRY_CAST(regexp_extract(fields[list_position(names, variable)], '^ *([+-]?[0-9]+) *$', 1)
                    AS INTEGER) AS code
    FROM wave_records,
         unnest(['uf', 'v1013', 'v1022', 'a002', 'a003', 'a004', 'a005', 'b0011', 'b0012', 'b0013',
                 'b0014', 'b00111', 'b002', 'b006', 'b011', 'b005', 'c001', 'c011a', 'd0021', 'e001'])
             variables(variable)
), shares AS (
    SELECT ano_mes, file_id, baseline_id, variable, code,
           count(*) FILTER (answered_in = baseline_id) AS earlier,
           count(*) FILTER (answered_in = file_id) AS later,
           (sum(earlier) OVER question)::BIGINT AS rows_before,
           (sum(later) OVER question)::BIGINT AS rows_after
    FROM pairs JOIN answers ON answered_in IN (file_id, baseline_id)
    WHERE same_month OR variable <> 'v1013'
    GROUP BY ano_mes, file_id, baseline_id, variable, code
    WINDOW question AS (PARTITION BY file_id, variable)
), changes AS (
    SELECT *, abs(later / rows_after - earlier / rows_before) AS change,
           (earlier + later) / (rows_before + rows_after) AS pooled,
           sqrt(pooled * (1 - pooled) * (1 / rows_before + 1 / rows_after)) AS standard_error
    FROM shares WHERE rows_before > 0 AND rows_after > 0
)
SELECT ano_mes, file_id, baseline_id, variable, rows_before, rows_after,
       50 * sum(change) OVER question AS moved,
       50 * sum(greatest(change - 3 * standard_error, 0)) OVER question AS unexplained,
       code,
       (20000 * earlier + rows_before) // (2 * rows_before) / 100 AS pct_before,
       (20000 * later + rows_after) // (2 * rows_after) / 100 AS pct_after
FROM changes
WINDOW question AS (PARTITION BY file_id, variable)
QUALIFY row_number() OVER (
    question ORDER BY abs(earlier * rows_after - later * rows_before) DESC, code NULLS FIRST) = 1

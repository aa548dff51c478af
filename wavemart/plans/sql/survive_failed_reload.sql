WITH judged AS (
    SELECT file_id, ano_mes, age, has_all_variables, count(line_id) AS records,
           count(*) FILTER (len(malformed) > 0) AS bad,
           count(*) FILTER (is_valid) AS valid,
           count(*) FILTER (is_valid AND len(malformed) = 0) AS good
    FROM wave_faults GROUP BY file_id, ano_mes, age, has_all_variables
), outcomes AS (
    SELECT stage, ano_mes, oldest, newest,
           stage <> 'initial' AND newest.has_all_variables
               AND (stage = 'quarantine' OR newest.bad = 0) AS reloaded
    FROM (SELECT ano_mes, arg_min(judged, file_id) AS oldest, arg_max(judged, file_id) AS newest
          FROM judged GROUP BY ano_mes),
         (VALUES ('initial'), ('strict'), ('quarantine')) stages(stage)
)
SELECT stage, ano_mes, stage = 'initial' OR reloaded AS loaded,
       if(reloaded, newest.file_id, oldest.file_id) AS file_id,
       if(reloaded, newest.records, oldest.records) AS raw_rows,
       if(reloaded, newest.bad, 0) AS quarantined,
       if(reloaded, newest.good, oldest.valid) AS conformed_rows,
       conformed_rows AS total_pessoas
FROM outcomes

WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY posicao) AS occurrence
    FROM (SELECT ano_mes, file_id, generate_subscripts(names, 1)::INTEGER AS posicao,
                 unnest(names) AS name
          FROM wave_headers WHERE age = 0)
), answered AS (
    SELECT file_id, posicao, count(field) AS filled
    FROM (SELECT file_id, generate_subscripts(fields, 1) AS posicao, unnest(fields) AS field
          FROM wave_records)
    GROUP BY ALL
)
SELECT ano_mes, file_id, listed.posicao, name,
       if(occurrence > 1 OR name IN ('', 'ano_mes', 'record_no', 'posicao')
              OR regexp_matches(name, '^_|__[0-9]+$'),
          name || '__' || occurrence, name) AS stored_as,
       coalesce(filled, 0) AS filled
FROM listed LEFT JOIN answered USING (file_id, posicao)

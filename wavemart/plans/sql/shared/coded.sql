-- Every raw row with its keys as text and all other columns as integer codes.
SELECT record_no, ano_mes, estrato, upa, v1008, a001,
       CASE WHEN regexp_full_match(v1032, ' *[0-9]+(\.[0-9]+)? *')
            THEN nullif(CAST(trim(v1032) AS DOUBLE), 0) END AS weight,
       TRY_CAST(regexp_extract(
           COLUMNS(* EXCLUDE (record_no, ano_mes, estrato, upa, v1008, a001)),
           '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
FROM survey_raw

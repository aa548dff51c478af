SELECT ano_mes, count(*) AS rows_before,
       count(*) FILTER (blank) AS age_blank,
       count(*) FILTER (NOT blank AND age IS NULL) AS age_malformed,
       count(*) FILTER (age < 0) AS age_negative,
       age_blank + age_malformed + age_negative AS rejected,
       rows_before - rejected AS rows_after
FROM (SELECT ano_mes, coalesce(trim(a002, ' '), '') = '' AS blank,
             TRY_CAST(regexp_extract(a002, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS age
      FROM survey_raw)
GROUP BY ano_mes

SELECT ano_mes, rule, count(*) FILTER (broken) AS violations,
       min(record_no) FILTER (broken) AS first_record_no
FROM (SELECT ano_mes, record_no, unnest([
          {rule: 'remote_without_work', broken: c011a = 1 AND c001 IS DISTINCT FROM 1},
          {rule: 'hospital_without_symptoms', broken: b006 = 1 AND NOT ill},
          {rule: 'work_under_14', broken: c001 = 1 AND a002 < 14},
          {rule: 'month_mismatch', broken: v1013 IS NOT NULL
                                   AND v1013 IS DISTINCT FROM TRY_CAST(ano_mes[-2:] AS INTEGER)},
          {rule: 'unknown_state', broken: NOT listed}
      ], max_depth := 2) FROM people)
GROUP BY ALL

WITH RECURSIVE base AS (
    SELECT list_sort([symptom.name FOR symptom IN [
               {name: 'b0011', answer: b0011}, {name: 'b0012', answer: b0012},
               {name: 'b0013', answer: b0013}, {name: 'b0014', answer: b0014},
               {name: 'b0015', answer: b0015}, {name: 'b0016', answer: b0016},
               {name: 'b0017', answer: b0017}, {name: 'b0018', answer: b0018},
               {name: 'b0019', answer: b0019}, {name: 'b00110', answer: b00110},
               {name: 'b00111', answer: b00111}, {name: 'b00112', answer: b00112},
               {name: 'b00113', answer: b00113}
           ] IF symptom.answer = 1]) AS present, b006
    FROM people WHERE len(present) > 0
), sets(members, present, b006) AS (
    SELECT []::VARCHAR[], present, b006 FROM base
    UNION ALL
    SELECT list_append(members, next), present, b006
    FROM (SELECT *, unnest(present) AS next FROM sets)
    WHERE next > coalesce(members[-1], '')
)
SELECT array_to_string(members, '+') AS symptoms, len(members)::INTEGER AS size,
       qtd, qtd_internados,
       (20000 * qtd + everyone) // (2 * everyone) / 100 AS pct_base,
       (20000 * qtd_internados + qtd) // (2 * qtd) / 100 AS pct_internados
FROM (SELECT members, count(*) AS qtd, count(*) FILTER (b006 = 1) AS qtd_internados,
             (SELECT count(*) FROM base) AS everyone
      FROM sets GROUP BY members)
WHERE len(members) > 0 AND 100 * qtd >= everyone

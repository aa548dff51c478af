SELECT ano_mes, regiao, indicador, count(*) FILTER (inside) AS base,
       count(*) FILTER (inside AND answer = 1) AS qtd,
       (20000 * qtd + base) // nullif(2 * base, 0) / 100 AS pct
FROM (SELECT ano_mes, regiao, unnest([
          {indicador: 'remoto_entre_ocupados', inside: c001 = 1, answer: c011a},
          {indicador: 'procurou_entre_sintomaticos', inside: ill, answer: b002},
          {indicador: 'internado_entre_sintomaticos', inside: ill, answer: b006},
          {indicador: 'trabalhou_entre_sintomaticos', inside: ill, answer: c001}
      ], max_depth := 2) FROM people)
GROUP BY ano_mes, regiao, indicador

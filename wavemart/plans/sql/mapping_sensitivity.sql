SELECT ano_mes, indicador,
       sum(if(in_use, 20001, 1)) // sum(2) / 100 AS pct_in_use,
       sum(if(documented, 20001, 1)) // sum(2) / 100 AS pct_documented,
       count(*) FILTER ((in_use IS TRUE) <> (documented IS TRUE)) AS disagreements
FROM (SELECT ano_mes, unnest([
          {indicador: 'internados', in_use: b006 = 1, documented: b005 = 1},
          {indicador: 'plano_saude', in_use: b011 = 1, documented: b007 = 1},
          {indicador: 'ficou_em_casa', in_use: b005 = 1, documented: f001 = 1},
          {indicador: 'remoto', in_use: c011a = 1, documented: c013 = 1},
          {indicador: 'bolsa_familia', in_use: d0021 = 1, documented: e001 = 1},
          {indicador: 'auxilio', in_use: e001 = 1, documented: 1 IN (e0021, e0022, e0023, e0024)}
      ], max_depth := 2) FROM people)
GROUP BY ALL

-- The rows with a valid age, with their labels.
SELECT c.*,
       coalesce(month.label, 'Desconhecido') AS mes_desc,
       s.uf IS NOT NULL AS listed,
       coalesce(s.nome_uf, 'Não informado') AS nome_uf,
       coalesce(s.regiao, 'Não informado') AS regiao,
       coalesce(sex.label, 'Não informado') AS sexo_desc,
       coalesce(race.label, 'Ignorado') AS cor_raca_desc,
       coalesce(school.label, 'Não informado') AS escolaridade_desc,
       coalesce(area.label, 'Não informado') AS tipo_area_desc,
       CASE WHEN a002 >= 70 THEN '70+'
            WHEN a002 >= 30 THEN (a002 // 10 * 10) || '-' || (a002 // 10 * 10 + 9)
            WHEN a002 >= 18 THEN '18-29'
            ELSE '0-17' END AS faixa_etaria,
       coalesce(1 IN (b0011, b0012, b0013, b0014, b00111), FALSE) AS ill
FROM coded c
LEFT JOIN states s ON s.uf = c.uf
LEFT JOIN codebook month ON month.variable = 'ano_mes'
     AND month.code = TRY_CAST(regexp_extract(ano_mes, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
LEFT JOIN codebook sex ON sex.variable = 'a003' AND sex.code = a003
LEFT JOIN codebook race ON race.variable = 'a004' AND race.code = a004
LEFT JOIN codebook school ON school.variable = 'a005' AND school.code = a005
LEFT JOIN codebook area ON area.variable = 'v1022' AND area.code = v1022
WHERE a002 >= 0

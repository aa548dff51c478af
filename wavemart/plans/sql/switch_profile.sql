WITH says AS (
    SELECT ano_mes,
           [name FOR name IN ['b005', 'b006', 'b007', 'b011', 'c011a', 'c013', 'd0021', 'e001', 'f001',
                              'e0021', 'e0022', 'e0023', 'e0024']
            IF regexp_full_match(fields[list_position(names, name)], ' *\+?0*1 *')] AS yes
    FROM wave_records
    WHERE age = 0
      AND TRY_CAST(regexp_extract(fields[list_position(names, 'a002')], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) >= 0
)
SELECT profile, ano_mes, count(*) AS total_pessoas,
       count(*) FILTER (list_contains(yes, internados)) AS qtd_internados,
       count(*) FILTER (list_contains(yes, plano)) AS qtd_plano_saude,
       count(*) FILTER (list_contains(yes, casa)) AS qtd_ficou_em_casa,
       count(*) FILTER (list_contains(yes, remoto)) AS qtd_remoto,
       count(*) FILTER (list_contains(yes, bolsa)) AS qtd_bolsa_familia,
       count(*) FILTER (list_has_any(yes, auxilio)) AS qtd_auxilio
FROM says, (VALUES ('in_use', 'b006', 'b011', 'b005', 'c011a', 'd0021', ['e001']),
                   ('documented', 'b005', 'b007', 'f001', 'c013', 'e001', ['e0021', 'e0022', 'e0023', 'e0024']))
           profiles(profile, internados, plano, casa, remoto, bolsa, auxilio)
GROUP BY profile, ano_mes

-- Every row of the six marts before (1) and after (2) the updates. "counts" lists the place of
-- each of the mart's indicators once for every person for whom it holds.
WITH records AS (
    SELECT release_no, ano_mes,
           TRY_CAST(regexp_extract(
               COLUMNS(['uf', 'a002', 'a003', 'a004', 'a005', 'b0011', 'b0012', 'b0013', 'b0014',
                        'b00111', 'b002', 'b006', 'b011', 'b005', 'c001', 'c011a', 'd0021', 'e001']),
               '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    FROM (SELECT DISTINCT 1 AS release_no, * FROM survey_raw
          UNION ALL BY NAME
          SELECT 2 AS release_no, * FROM merged_records)
), labelled AS (
    SELECT r.*,
           if(a002 < 18, 0, least(greatest(a002 // 10, 2), 7))::VARCHAR AS band,
           coalesce(s.regiao, 'Não informado') AS region,
           coalesce(sex.label, 'Não informado') AS sex,
           coalesce(race.label, 'Ignorado') AS race,
           coalesce(school.label, 'Não informado') AS school,
           1 IN (b0011, b0012, b0013, b0014, b00111) AS ill
    FROM records r
    LEFT JOIN states s ON s.uf = r.uf
    LEFT JOIN codebook sex ON sex.variable = 'a003' AND sex.code = a003
    LEFT JOIN codebook race ON race.variable = 'a004' AND race.code = a004
    LEFT JOIN codebook school ON school.variable = 'a005' AND school.code = a005
    WHERE a002 >= 0
), placed AS (
    SELECT release_no, ano_mes, unnest([
        {tabela: 'spec_sintomas_por_perfil', cell: [band, sex, region], years: 0,
         holds: [b0011 = 1, b0012 = 1, b0013 = 1, b0014 = 1, b00111 = 1, ill]},
        {tabela: 'spec_busca_atendimento', cell: [band, sex, region], years: 0,
         holds: [b002 = 1, b006 = 1, b011 = 1, ill]},
        {tabela: 'spec_impacto_economico', cell: [band, sex, race, school], years: 0,
         holds: [c001 = 1, c011a = 1, d0021 = 1, e001 = 1, ill]},
        {tabela: 'spec_comportamento_pandemia', cell: [band, sex, region, school], years: 0,
         holds: [b005 = 1, b005 = 2, b005 = 3, c001 = 1, c011a = 1,
                 c001 = 1 AND 1 IN (b0011, b0012)]},
        {tabela: 'spec_indicadores_regionais', cell: [uf::VARCHAR], years: a002,
         holds: [ill, b0014 = 1, b002 = 1, b006 = 1, b011 = 1, c001 = 1, c011a = 1, d0021 = 1,
                 e001 = 1, b005 = 1]},
        {tabela: 'spec_evolucao_mensal', cell: [], years: a002,
         holds: [ill, b0011 = 1, b0012 = 1, b0013 = 1, b0014 = 1, b00111 = 1, b002 = 1, b006 = 1,
                 b011 = 1, c001 = 1, c011a = 1, d0021 = 1, e001 = 1, b005 = 1, b005 = 2, b005 = 3]}
    ], max_depth := 2)
    FROM labelled
)
SELECT release_no, tabela, ano_mes, cell, count(*) AS total_pessoas,
       list_sort(flatten(list([place FOR yes, place IN holds IF yes]))) AS counts,
       (20 * sum(years) + count(*)) // (2 * count(*)) AS mean_age_tenths
FROM placed GROUP BY release_no, tabela, ano_mes, cell

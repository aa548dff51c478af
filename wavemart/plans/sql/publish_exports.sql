WITH heads AS (
    SELECT 'sor' AS layer, 149 AS width, ano_mes, a002 FROM coded
    QUALIFY row_number() OVER (PARTITION BY ano_mes ORDER BY record_no) <= 100
    UNION ALL
    SELECT 'sot', 42, ano_mes, a002 FROM coded WHERE a002 >= 0
    QUALIFY row_number() OVER (PARTITION BY ano_mes ORDER BY record_no) <= 100
)
SELECT tabela || '_preview.csv' AS file_name, count(DISTINCT cell) AS linhas, colunas, count(cell) AS soma
FROM (VALUES ('spec_sintomas_por_perfil', 18), ('spec_busca_atendimento', 15),
             ('spec_impacto_economico', 17), ('spec_comportamento_pandemia', 18),
             ('spec_indicadores_regionais', 27), ('spec_evolucao_mensal', 37)) marts(tabela, colunas)
LEFT JOIN mart_cells USING (tabela)
GROUP BY tabela, colunas
UNION ALL
SELECT layer || '_preview_' || replace(replace(replace(ano_mes, '%', '%25'), '/', '%2F'), '*', '%2A') || '.csv',
       count(*), width, sum(greatest(a002, 0))::BIGINT
FROM heads GROUP BY layer, width, ano_mes

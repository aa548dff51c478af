SELECT 'sor_survey' AS tabela, count(*) AS linhas, count(DISTINCT ano_mes) AS particoes
FROM survey_raw
UNION ALL
SELECT 'sot_survey', count(*), count(DISTINCT ano_mes) FROM people
UNION ALL
SELECT tabela, count(DISTINCT cell), 0
FROM (VALUES ('spec_sintomas_por_perfil'), ('spec_busca_atendimento'), ('spec_impacto_economico'),
             ('spec_comportamento_pandemia'), ('spec_indicadores_regionais'),
             ('spec_evolucao_mensal')) marts(tabela)
LEFT JOIN mart_cells USING (tabela)
GROUP BY tabela

SELECT tabela, count(DISTINCT cell) AS linhas
FROM (VALUES ('spec_sintomas_por_perfil'), ('spec_busca_atendimento'), ('spec_impacto_economico'),
             ('spec_comportamento_pandemia'), ('spec_indicadores_regionais'),
             ('spec_evolucao_mensal')) marts(tabela)
LEFT JOIN mart_cells USING (tabela)
GROUP BY tabela

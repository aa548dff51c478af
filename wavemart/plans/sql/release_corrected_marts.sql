SELECT stage, tabela, release_no, count(cell) AS linhas,
       coalesce(sum(total_pessoas), 0)::BIGINT AS total_pessoas,
       coalesce(sum(len(counts)), 0)::BIGINT AS qtd_sum, count(cell) AS exported_rows
FROM (VALUES ('first', 1), ('stopped', 1), ('finished', 2)) stages(stage, release_no)
CROSS JOIN (VALUES ('spec_sintomas_por_perfil'), ('spec_busca_atendimento'),
                   ('spec_impacto_economico'), ('spec_comportamento_pandemia'),
                   ('spec_indicadores_regionais'), ('spec_evolucao_mensal')) marts(tabela)
LEFT JOIN release_cells USING (release_no, tabela)
GROUP BY stage, tabela, release_no

-- For each of the six marts and each valid row, the mart row that counts it.
SELECT ano_mes, ill, unnest([
    {tabela: 'spec_sintomas_por_perfil', cell: [ano_mes, faixa_etaria, sexo_desc, regiao]},
    {tabela: 'spec_busca_atendimento', cell: [ano_mes, faixa_etaria, sexo_desc, regiao]},
    {tabela: 'spec_impacto_economico',
     cell: [ano_mes, faixa_etaria, sexo_desc, cor_raca_desc, escolaridade_desc]},
    {tabela: 'spec_comportamento_pandemia',
     cell: [ano_mes, faixa_etaria, sexo_desc, regiao, escolaridade_desc]},
    {tabela: 'spec_indicadores_regionais', cell: [ano_mes, uf::VARCHAR]},
    {tabela: 'spec_evolucao_mensal', cell: [ano_mes]}
], max_depth := 2)
FROM people

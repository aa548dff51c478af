WITH answers AS (
    SELECT map(list([variable, code::VARCHAR]), list(label)) AS label FROM codebook
)
SELECT uf, v1013 AS mes_pesquisa, v1022 AS tipo_area, a002 AS idade, a003 AS sexo,
       a004 AS cor_raca, a005 AS escolaridade,
       b0011 AS sintoma_febre,
       b0012 AS sintoma_tosse,
       b0013 AS sintoma_dor_garganta,
       b0014 AS sintoma_dificuldade_respirar,
       b00111 AS sintoma_perda_cheiro_sabor,
       b002 AS procurou_estabelecimento_saude,
       b006 AS foi_internado,
       b011 AS possui_plano_saude,
       b005 AS fez_restricao_contato,
       c001 AS trabalhou_semana_passada,
       c011a AS trabalho_remoto,
       d0021 AS recebeu_bolsa_familia,
       e001 AS solicitou_auxilio_emergencial,
       ano_mes, nome_uf, regiao, sexo_desc, cor_raca_desc, escolaridade_desc, tipo_area_desc,
       faixa_etaria, mes_desc,
       coalesce(label[['b0011', b0011::VARCHAR]], 'Não aplicável')
           AS sintoma_febre_desc,
       coalesce(label[['b0012', b0012::VARCHAR]], 'Não aplicável')
           AS sintoma_tosse_desc,
       coalesce(label[['b0013', b0013::VARCHAR]], 'Não aplicável')
           AS sintoma_dor_garganta_desc,
       coalesce(label[['b0014', b0014::VARCHAR]], 'Não aplicável')
           AS sintoma_dificuldade_respirar_desc,
       coalesce(label[['b00111', b00111::VARCHAR]], 'Não aplicável')
           AS sintoma_perda_cheiro_sabor_desc,
       coalesce(label[['b002', b002::VARCHAR]], 'Não aplicável')
           AS procurou_estabelecimento_saude_desc,
       coalesce(label[['b006', b006::VARCHAR]], 'Não aplicável')
           AS foi_internado_desc,
       coalesce(label[['b011', b011::VARCHAR]], 'Não aplicável')
           AS possui_plano_saude_desc,
       coalesce(label[['b005', b005::VARCHAR]], 'Não aplicável')
           AS fez_restricao_contato_desc,
       coalesce(label[['c001', c001::VARCHAR]], 'Não aplicável')
           AS trabalhou_semana_passada_desc,
       coalesce(label[['c011a', c011a::VARCHAR]], 'Não aplicável')
           AS trabalho_remoto_desc,
       coalesce(label[['d0021', d0021::VARCHAR]], 'Não aplicável')
           AS recebeu_bolsa_familia_desc,
       coalesce(label[['e001', e001::VARCHAR]], 'Não aplicável')
           AS solicitou_auxilio_emergencial_desc
FROM people, answers

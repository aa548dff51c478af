SELECT ano_mes, nome_uf, regiao, a002 AS idade, sexo_desc,
       coalesce(fever.label, 'Não aplicável') AS sintoma_febre_desc,
       coalesce(cough.label, 'Não aplicável') AS sintoma_tosse_desc,
       coalesce(remote.label, 'Não aplicável') AS trabalho_remoto_desc
FROM people
LEFT JOIN codebook fever ON fever.variable = 'b0011' AND fever.code = b0011
LEFT JOIN codebook cough ON cough.variable = 'b0012' AND cough.code = b0012
LEFT JOIN codebook remote ON remote.variable = 'c011a' AND remote.code = c011a
WHERE ano_mes = '202011' AND c001 = 1 AND 1 IN (b0011, b0012)

SELECT ano_mes,
       row_number() OVER (PARTITION BY ano_mes ORDER BY record_no)::INTEGER AS posicao,
       record_no, nome_uf, a002 AS idade, faixa_etaria, sexo_desc,
       coalesce(label, 'Não aplicável') AS sintoma_febre_desc
FROM people LEFT JOIN codebook ON variable = 'b0011' AND code = b0011
QUALIFY posicao <= 100

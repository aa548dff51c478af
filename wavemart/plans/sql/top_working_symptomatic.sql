SELECT ano_mes, mes_desc, regiao, faixa_etaria, sexo_desc, escolaridade_desc, total_pessoas,
       COLUMNS('_sintomatico_trabalhando$')
FROM behaviour_cells
ORDER BY pct_sintomatico_trabalhando DESC, ano_mes, regiao, faixa_etaria, sexo_desc,
         escolaridade_desc
LIMIT 10

-- The valid rows with a 0 or 1 for each indicator.
SELECT *,
       if(ill, 1, 0) AS qtd_sintomaticos,
       if(b0011 = 1, 1, 0) AS qtd_febre,
       if(b0012 = 1, 1, 0) AS qtd_tosse,
       if(b0013 = 1, 1, 0) AS qtd_dor_garganta,
       if(b0014 = 1, 1, 0) AS qtd_dificuldade_respirar,
       if(b00111 = 1, 1, 0) AS qtd_perda_cheiro_sabor,
       if(b002 = 1, 1, 0) AS qtd_procurou_saude,
       if(b006 = 1, 1, 0) AS qtd_internados,
       if(b011 = 1, 1, 0) AS qtd_plano_saude,
       if(c001 = 1, 1, 0) AS qtd_trabalhou,
       if(c011a = 1, 1, 0) AS qtd_remoto,
       if(d0021 = 1, 1, 0) AS qtd_bolsa_familia,
       if(e001 = 1, 1, 0) AS qtd_auxilio,
       if(b005 = 1, 1, 0) AS qtd_ficou_em_casa,
       if(b005 = 2, 1, 0) AS qtd_reduziu_contato,
       if(b005 = 3, 1, 0) AS qtd_vida_normal,
       if(c001 = 1 AND 1 IN (b0011, b0012), 1, 0) AS qtd_sintomatico_trabalhando
FROM people

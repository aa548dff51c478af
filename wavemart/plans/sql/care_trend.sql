SELECT ano_mes, mes_desc, pct_procurou_saude, pct_internados AS pct_internado,
       if(qtd_sintomaticos > 0, taxa_internacao_sintomaticos, NULL) AS taxa_internacao_sintomaticos
FROM month_rates ORDER BY ano_mes

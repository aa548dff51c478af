SELECT tabela, ano_mes, count(DISTINCT cell) AS linhas, count(*) AS total_pessoas,
       if(tabela = 'spec_comportamento_pandemia', NULL, count(*) FILTER (ill)) AS qtd_sintomaticos
FROM mart_cells GROUP BY tabela, ano_mes

SELECT ano_mes, mes_desc, count(*) AS total_pessoas FROM people GROUP BY ALL ORDER BY ano_mes

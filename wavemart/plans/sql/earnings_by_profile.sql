SELECT ano_mes, escolaridade_desc, sexo_desc, count(*) AS workers, avg(earnings) AS mean_earnings,
       list_sort(list(earnings))[(count(*) + 3) // 4] AS p25,
       list_sort(list(earnings))[(count(*) + 1) // 2] AS p50,
       list_sort(list(earnings))[(3 * count(*) + 3) // 4] AS p75
FROM earners GROUP BY ALL

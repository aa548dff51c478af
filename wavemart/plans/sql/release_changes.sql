SELECT tabela, ano_mes,
       count(*) FILTER (a.release_no IS NULL) AS rows_added,
       count(*) FILTER (b.release_no IS NULL) AS rows_removed,
       count(*) FILTER (a.total_pessoas <> b.total_pessoas OR a.counts <> b.counts
                        OR a.mean_age_tenths <> b.mean_age_tenths) AS rows_changed,
       coalesce(sum(a.total_pessoas), 0)::BIGINT AS pessoas_before,
       coalesce(sum(b.total_pessoas), 0)::BIGINT AS pessoas_after
FROM (SELECT * FROM release_cells WHERE release_no = 1) a
FULL JOIN (SELECT * FROM release_cells WHERE release_no = 2) b USING (tabela, ano_mes, cell)
GROUP BY tabela, ano_mes

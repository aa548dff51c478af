SELECT uf, n_out, k_out, n_nov, k_nov,
       CASE WHEN p > 0 AND p < 1
            THEN (k_nov / n_nov - k_out / n_out) / sqrt(p * (1 - p) * (1 / n_out + 1 / n_nov))
       END AS z,
       coalesce(abs(z) > 1.96, FALSE) AS significant
FROM (SELECT uf, a.total_pessoas AS n_out, a.qtd_sintomaticos AS k_out,
             b.total_pessoas AS n_nov, b.qtd_sintomaticos AS k_nov,
             (k_out + k_nov) / (n_out + n_nov) AS p
      FROM state_rates a JOIN state_rates b USING (uf)
      WHERE a.listed AND a.ano_mes = '202010' AND b.ano_mes = '202011')

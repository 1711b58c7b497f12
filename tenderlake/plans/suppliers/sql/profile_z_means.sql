SELECT profile, variable, avg(z) AS mean_z, avg(transformed) AS centre
FROM supplier_matrix
JOIN rule_profiles USING (supplier_id)
GROUP BY ALL

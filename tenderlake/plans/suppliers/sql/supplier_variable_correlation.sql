SELECT a.variable AS variable_a, b.variable AS variable_b,
    CASE WHEN max(a.z) > 0 AND max(b.z) > 0 THEN round(corr(a.transformed, b.transformed), 2) END
        AS correlation
FROM supplier_matrix a
JOIN supplier_matrix b USING (supplier_id)
GROUP BY ALL

SELECT variable, count(*) AS suppliers,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(raw) = max(raw) THEN 0 ELSE skewness(raw) END
        AS skew_before,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(z) = max(z) THEN 0 ELSE skewness(z) END AS skew_after
FROM supplier_matrix
GROUP BY variable

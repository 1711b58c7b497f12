SELECT supplier_id, supplier_size, awarded_amount,
    CASE WHEN lines_won = 0 THEN 'no_awards' WHEN segments >= 5 THEN 'generalist'
        WHEN mean_rivals < 1 THEN 'niche' ELSE 'focused' END AS profile
FROM supplier_features
WHERE lines_resolved >= 5

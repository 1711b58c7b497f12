SELECT term,
    row_number() OVER (PARTITION BY term ORDER BY lines_offered DESC, supplier_id)::INT AS rank,
    supplier_id, supplier_name, lines_offered
FROM supplier_features
LEFT JOIN dim_suppliers USING (supplier_id)
JOIN (VALUES ('técni'), ('s.a.'), ('0001')) searches(term)
    ON contains(lower(supplier_name), term) OR contains(supplier_id, term)
WHERE lines_resolved >= 5
QUALIFY rank <= 50

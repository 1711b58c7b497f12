SELECT breakdown, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY breakdown ORDER BY count(*) DESC, category)::INT AS rank
FROM (
    SELECT 'supplier_size' AS breakdown, supplier_size AS category FROM dim_suppliers
    UNION ALL SELECT 'procedure_type', procedure_type FROM fact_tender_lines
)
GROUP BY breakdown, category

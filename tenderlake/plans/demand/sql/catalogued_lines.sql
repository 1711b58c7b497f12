SELECT t.*, segment, segment_name, p.description AS product_description
FROM fact_tender_lines t
JOIN dim_products p ON p.product_code = product_key(t.product_code)
WHERE segment_name IS NOT NULL

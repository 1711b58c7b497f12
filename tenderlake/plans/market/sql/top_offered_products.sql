SELECT row_number() OVER (ORDER BY count(*) DESC, product_code)::INT AS rank, product_code,
    left(coalesce(description, product_code), 40) AS label, segment, segment_name,
    count(*) AS offers, count(DISTINCT tender_line) AS tender_lines,
    count(DISTINCT supplier_id) AS suppliers
FROM offered_products
GROUP BY product_code, description, segment, segment_name
QUALIFY rank <= 20

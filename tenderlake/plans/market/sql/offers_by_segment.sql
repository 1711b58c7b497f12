SELECT segment, segment_name, count(*) AS offers, count(DISTINCT tender_line) AS tender_lines,
    count(DISTINCT supplier_id) AS suppliers
FROM offered_products
GROUP BY ALL

SELECT o.*, description, segment, segment_name,
    CASE WHEN tender_no IS NOT NULL AND line_no IS NOT NULL THEN [tender_no, line_no] END
        AS tender_line
FROM fact_offer_lines o
LEFT JOIN dim_products p ON p.product_code = product_key(o.product_code)

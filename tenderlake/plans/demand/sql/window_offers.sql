SELECT segment, l.product_code, tender_no, line_no, supplier_id, price, estimated_price
FROM window_lines l
JOIN (
    SELECT *, CASE WHEN unit_price > 0 THEN reportable(unit_price) END AS price
    FROM fact_offer_lines
) USING (tender_no, line_no)

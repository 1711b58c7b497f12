SELECT segment, l.product_code, l.institution_id, tender_no, line_no, offer_no, supplier_id,
    awarded_on, amount, price, estimated_price,
    CASE WHEN awarded_on >= published_on THEN (awarded_on - published_on)::DOUBLE END AS days
FROM window_lines l
JOIN (
    SELECT *, reportable(line_amount) AS amount,
        CASE WHEN unit_price > 0 THEN reportable(unit_price) END AS price
    FROM fact_award_lines
) USING (tender_no, line_no)

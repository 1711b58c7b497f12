SELECT offer_no, line_no, tender_no, supplier_id, supplier_name, supplier_size, tender_title,
    description, institution_name, tender_status, published_on, offered_price,
    score AS probability, percent_rank() OVER (ORDER BY score) AS percentile,
    CASE WHEN percentile >= 2 / 3 THEN 'high' WHEN percentile >= 1 / 3 THEN 'medium' ELSE 'low' END
        AS priority
FROM candidate_offers
WHERE is_open

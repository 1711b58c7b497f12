SELECT term,
    row_number() OVER (PARTITION BY term ORDER BY probability DESC, offer_no, line_no) AS rank,
    ranked_open_offers.*
FROM (VALUES ('técni'), ('s.a.'), ('0001')) searches(term)
JOIN ranked_open_offers ON contains(lower(supplier_name), term) OR contains(supplier_id, term)

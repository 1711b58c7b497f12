SELECT (5 * least(20 * numerator // denominator, 19))::INT AS from_percent, count(*) AS offers,
    count(DISTINCT supplier_id) AS suppliers,
    (SELECT count(DISTINCT supplier_id) FROM pending_set) AS all_suppliers
FROM candidate_offers
WHERE is_open
GROUP BY from_percent

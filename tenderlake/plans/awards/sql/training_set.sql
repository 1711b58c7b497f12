SELECT offer_no, line_no, offered_on, supplier_size, procedure_type, awarded_suppliers,
    prior_success_rate, budget_ratio, prior_products, requested_quantity, offered_quantity,
    bidders, relative_price, won
FROM candidate_offers
WHERE won IS NOT NULL

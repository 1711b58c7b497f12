SELECT offer_no, line_no, tender_no, supplier_id, supplier_size, procedure_type,
    awarded_suppliers, prior_success_rate, budget_ratio, prior_products, requested_quantity,
    offered_quantity, bidders, relative_price
FROM candidate_offers
WHERE is_open

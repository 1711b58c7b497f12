SELECT o.offer_no, o.line_no, o.tender_no, o.supplier_id, o.offered_on, supplier_size,
    procedure_type, awarded_suppliers, prior_success_rate, budget_ratio, prior_products,
    t.quantity AS requested_quantity, o.quantity AS offered_quantity, bidders, relative_price,
    supplier_name, tender_title, description, institution_name, tender_status, published_on,
    offered_price,
    (coalesce(prior_wins, 0) + 1) AS numerator,
    (coalesce(prior_offers, 0) + 2) * greatest(bidders, 1) AS denominator,
    numerator / denominator AS score,
    NOT awarded AND DATE '2026-09-30' - opens_on BETWEEN 0 AND 90 AS is_open,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM fact_award_lines a
            WHERE a.tender_no = o.tender_no AND a.line_no = o.line_no
                AND a.offer_no = o.offer_no AND a.supplier_id = o.supplier_id
        ) THEN TRUE
        WHEN o.tender_no IN (SELECT tender_no FROM fact_award_lines) THEN FALSE
        WHEN DATE '2026-09-30' - o.offered_on > 90 THEN FALSE
    END AS won
FROM (SELECT *, reportable(unit_price) AS offered_price FROM fact_offer_lines) o
JOIN fact_tender_lines t ON t.tender_no = o.tender_no AND t.line_no = o.line_no
LEFT JOIN dim_suppliers s ON s.supplier_id = o.supplier_id
LEFT JOIN dim_institutions i ON i.institution_id = t.institution_id
LEFT JOIN offer_history_point_in_time h ON h.offer_no = o.offer_no

WITH offers AS (
    SELECT DISTINCT offer_no, supplier_id, offered_on,
        EXISTS (
            SELECT 1 FROM fact_award_lines a
            WHERE a.offer_no = o.offer_no AND a.supplier_id = o.supplier_id
        ) AS won
    FROM fact_offer_lines o
    WHERE supplier_id IS NOT NULL AND offered_on IS NOT NULL
)
SELECT offer_no, supplier_id, offered_on,
    (
        SELECT count(*) FROM offers p
        WHERE p.supplier_id = o.supplier_id AND p.offered_on < o.offered_on
    ) AS prior_offers,
    (
        SELECT count(*) FROM offers p
        WHERE p.supplier_id = o.supplier_id AND p.offered_on < o.offered_on AND p.won
    ) AS prior_wins,
    (
        SELECT avg(p.won::INT) FROM offers p
        WHERE p.supplier_id = o.supplier_id AND p.offered_on < o.offered_on
    ) AS prior_success_rate,
    (
        SELECT count(DISTINCT product_code) FROM fact_offer_lines p
        WHERE p.supplier_id = o.supplier_id AND p.offered_on < o.offered_on
    ) AS prior_products
FROM offers o

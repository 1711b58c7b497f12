WITH record AS (
    SELECT o.supplier_id, count(DISTINCT o.offer_no) AS made, count(DISTINCT a.offer_no) AS won,
        count(DISTINCT o.product_code) AS products
    FROM fact_offer_lines o
    LEFT JOIN (SELECT DISTINCT offer_no, supplier_id FROM fact_award_lines) a
        ON a.offer_no = o.offer_no AND a.supplier_id = o.supplier_id
    GROUP BY ALL
)
SELECT supplier_id, supplier_name, supplier_type, supplier_size, geo_zone,
    read_date(s.registered_on) AS registered_on, coalesce(made, 0) AS offers_made,
    coalesce(won, 0) AS offers_won, won / made AS success_rate,
    coalesce(products, 0) AS products_offered
FROM latest_suppliers s
LEFT JOIN record USING (supplier_id)

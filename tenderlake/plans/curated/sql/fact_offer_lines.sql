WITH lines AS (
    SELECT offer_no, line_no, product_code, currency, read_number(s.quantity) AS quantity,
        read_number(s.unit_price) AS price, read_number(s.fx_rate) AS fx_rate
    FROM stg_offer_lines s
    QUALIFY row_number() OVER (
        PARTITION BY offer_no, line_no
        ORDER BY period DESC, product_code DESC, s.quantity DESC, unit_price DESC, currency DESC,
            s.fx_rate DESC
    ) = 1
), headers AS (
    SELECT * FROM stg_offers
    QUALIFY row_number() OVER (
        PARTITION BY offer_no
        ORDER BY period DESC, tender_no DESC, supplier_id DESC, offered_on DESC, offer_type DESC
    ) = 1
), offers AS (
    SELECT offer_no, line_no, tender_no, supplier_id, read_date(h.offered_on) AS offered_on,
        offer_type, product_code, quantity, currency, fx_rate, in_colones(price) AS unit_price,
        quantity * in_colones(price) AS line_amount
    FROM lines
    JOIN headers h USING (offer_no)
), competition AS (
    SELECT tender_no, line_no, count(DISTINCT supplier_id) AS bidders FROM offers GROUP BY ALL
), rivals AS (
    SELECT own.tender_no, own.line_no, own.supplier_id, median(other.unit_price) AS rival_price
    FROM (SELECT DISTINCT tender_no, line_no, supplier_id FROM offers) own
    JOIN offers other ON other.tender_no = own.tender_no AND other.line_no = own.line_no
        AND other.supplier_id <> own.supplier_id AND other.quantity <> 0
    GROUP BY ALL
)
SELECT o.*, t.line_amount / nullif(o.line_amount, 0) AS budget_ratio, bidders,
    CASE WHEN o.quantity <> 0 THEN o.unit_price / nullif(rival_price, 0) END AS relative_price
FROM offers o
LEFT JOIN fact_tender_lines t USING (tender_no, line_no)
LEFT JOIN competition USING (tender_no, line_no)
LEFT JOIN rivals USING (tender_no, line_no, supplier_id)

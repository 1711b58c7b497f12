WITH winners AS (
    SELECT tender_no, line_no, offer_no, supplier_id, product_code, currency,
        read_number(s.quantity) AS quantity, read_number(s.unit_price) AS price,
        read_number(s.fx_rate) AS fx_rate
    FROM stg_award_lines s
    QUALIFY row_number() OVER (
        PARTITION BY tender_no, line_no, offer_no
        ORDER BY period DESC, product_code DESC, supplier_id DESC, s.quantity DESC,
            unit_price DESC, currency DESC, s.fx_rate DESC
    ) = 1
), decisions AS (
    SELECT *, read_number(line_amount) AS amount
    FROM stg_awards
    QUALIFY row_number() OVER (
        PARTITION BY tender_no, line_no
        ORDER BY period DESC, institution_id DESC, procedure_no DESC, procedure_title DESC,
            product_code DESC, awarded_on DESC, line_amount DESC
    ) = 1
)
SELECT tender_no, line_no, offer_no, institution_id, procedure_no, procedure_title,
    read_date(d.awarded_on) AS awarded_on, supplier_id, w.product_code, quantity, currency, fx_rate,
    in_colones(amount) AS line_amount, in_colones(price) AS unit_price
FROM winners w
JOIN decisions d USING (tender_no, line_no)

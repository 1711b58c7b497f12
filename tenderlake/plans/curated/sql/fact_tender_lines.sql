WITH lines AS (
    SELECT tender_no, line_no, lot_no, product_code, currency, description,
        read_number(s.quantity) AS quantity, read_number(s.unit_price) AS price,
        read_number(s.fx_rate) AS fx_rate, read_number(s.reserved_amount) AS reserved
    FROM stg_tender_lines s
    QUALIFY row_number() OVER (
        PARTITION BY tender_no, line_no
        ORDER BY period DESC, lot_no DESC, s.quantity DESC, unit_price DESC, currency DESC,
            s.fx_rate DESC, product_code DESC, reserved_amount DESC, description DESC
    ) = 1
), headers AS (
    SELECT *, read_number(estimated_amount) AS estimate
    FROM stg_tenders
    QUALIFY row_number() OVER (
        PARTITION BY tender_no
        ORDER BY period DESC, institution_id DESC, published_on DESC, procedure_no DESC,
            procedure_type DESC, procedure_mode DESC, tender_status DESC, tender_title DESC,
            opens_on DESC, object_class DESC, estimated_amount DESC
    ) = 1
)
SELECT l.tender_no, line_no, lot_no, institution_id, read_date(h.published_on) AS published_on,
    procedure_no, procedure_type, procedure_mode, tender_status, tender_title,
    read_date(h.opens_on) AS opens_on, object_class, product_code, currency, fx_rate,
    in_colones(estimate) AS estimated_amount, quantity, in_colones(price) AS unit_price,
    in_colones(reserved) AS line_amount, description,
    EXISTS (
        SELECT 1 FROM stg_award_lines a WHERE a.tender_no = l.tender_no AND a.line_no = l.line_no
    ) AS awarded
FROM lines l
JOIN headers h ON h.tender_no = l.tender_no

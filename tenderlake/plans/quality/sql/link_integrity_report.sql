WITH checks(check_name, checked, matched) AS (
    SELECT 'tender_buyer', count(*), count(i.institution_id)
    FROM fact_tender_lines LEFT JOIN dim_institutions i USING (institution_id)
    UNION ALL SELECT 'tender_product', count(*), count(p.product_code)
    FROM fact_tender_lines t
    LEFT JOIN dim_products p ON p.product_code = product_key(t.product_code)
    UNION ALL SELECT 'flag_award', count(*), count(a.tender_no)
    FROM fact_tender_lines
    LEFT JOIN (SELECT DISTINCT tender_no, line_no FROM fact_award_lines) a
        USING (tender_no, line_no)
    WHERE awarded
    UNION ALL SELECT 'offer_tender_line', count(*), count(t.tender_no)
    FROM fact_offer_lines LEFT JOIN fact_tender_lines t USING (tender_no, line_no)
    UNION ALL SELECT 'offer_supplier', count(*), count(s.supplier_id)
    FROM fact_offer_lines LEFT JOIN dim_suppliers s USING (supplier_id)
    UNION ALL SELECT 'award_tender_line', count(*), count(t.tender_no)
    FROM fact_award_lines LEFT JOIN fact_tender_lines t USING (tender_no, line_no)
    UNION ALL SELECT 'award_offer', count(*), count(o.offer_no)
    FROM fact_award_lines LEFT JOIN fact_offer_lines o USING (tender_no, line_no, offer_no)
)
SELECT check_name, checked, checked - matched AS unmatched,
    (checked - matched) / nullif(checked, 0) AS share
FROM checks

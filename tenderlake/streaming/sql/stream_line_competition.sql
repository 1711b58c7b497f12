SELECT tender_no, line_no, count(*) AS offers, count(DISTINCT supplier_id) AS bidders,
    min(reportable(unit_price)) FILTER (unit_price > 0) AS lowest_price,
    max(offered_on) AS last_offered_on
FROM fact_offer_lines
WHERE tender_no IS NOT NULL AND line_no IS NOT NULL
GROUP BY tender_no, line_no

SELECT count(DISTINCT institution_id) AS active_institutions,
    min(published_on) AS first_published_on, max(published_on) AS last_published_on,
    count(*) AS tender_lines, count(*) - count(o.tender_no) AS lines_without_offers,
    ((2000 * lines_without_offers + count(*)) // nullif(2 * count(*), 0)) / 10
        AS percent_without_offers,
    (SELECT count(*) FROM fact_award_lines) AS awards,
    (SELECT min(awarded_on) FROM fact_award_lines) AS first_awarded_on,
    (SELECT max(awarded_on) FROM fact_award_lines) AS last_awarded_on
FROM fact_tender_lines
LEFT JOIN (SELECT DISTINCT tender_no, line_no FROM fact_offer_lines) o USING (tender_no, line_no)

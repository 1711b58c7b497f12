WITH lines AS (
    SELECT segment, months::INT AS months, tender_no, line_no, published_on,
        CASE WHEN unit_price > 0 THEN reportable(unit_price) END AS estimated_price
    FROM catalogued_lines, range(1, 25) windows(months)
    WHERE published_on >= (SELECT max(published_on) FROM fact_tender_lines) - to_months(months)
), bidding AS (
    SELECT segment, months, count(DISTINCT supplier_id) AS suppliers,
        count(*) / count(DISTINCT (tender_no, line_no)) AS offers_per_line
    FROM lines
    JOIN fact_offer_lines USING (tender_no, line_no)
    GROUP BY segment, months
), awarding AS (
    SELECT segment, months, sum(reportable(line_amount)) AS awarded_amount,
        median(reportable(unit_price) / estimated_price) FILTER (unit_price > 0) AS award_ratio,
        median((awarded_on - published_on)::DOUBLE) FILTER (awarded_on >= published_on)
            AS median_days
    FROM lines
    JOIN fact_award_lines USING (tender_no, line_no)
    GROUP BY segment, months
)
SELECT segment, months, tenders, awarded_amount, coalesce(suppliers, 0) AS suppliers,
    offers_per_line, award_ratio, median_days
FROM (SELECT segment, months, count(DISTINCT tender_no) AS tenders FROM lines GROUP BY ALL)
LEFT JOIN bidding USING (segment, months)
LEFT JOIN awarding USING (segment, months)

WITH bids AS (
    SELECT *, reportable(unit_price) AS price, count(*) OVER line AS line_rows,
        median(reportable(unit_price)) OVER line AS line_median,
        EXISTS (
            SELECT 1 FROM fact_award_lines a
            WHERE a.tender_no = o.tender_no AND a.line_no = o.line_no
        ) AS resolved,
        EXISTS (
            SELECT 1 FROM fact_award_lines a
            WHERE a.tender_no = o.tender_no AND a.line_no = o.line_no
                AND a.supplier_id = o.supplier_id
        ) AS won
    FROM fact_offer_lines o
    WHERE tender_no IS NOT NULL AND line_no IS NOT NULL
    WINDOW line AS (PARTITION BY tender_no, line_no)
), money AS (
    SELECT supplier_id, sum(reportable(line_amount)) AS amount FROM fact_award_lines GROUP BY ALL
)
SELECT supplier_id, supplier_size, supplier_type, geo_zone, count(*) AS lines_offered,
    count(DISTINCT tender_no) AS tenders, count(DISTINCT segment) AS segments,
    nullif(count(DISTINCT institution_id), 0) AS institutions,
    count(*) FILTER (resolved) AS lines_resolved, count(*) FILTER (won) AS lines_won,
    sum(line_rows - 1)::DOUBLE / count(*) AS mean_rivals,
    median(price / line_median) FILTER (line_rows >= 2 AND line_median > 0)
        AS median_relative_price,
    coalesce(amount, 0) AS awarded_amount
FROM bids b
LEFT JOIN dim_products p ON p.product_code = product_key(b.product_code)
LEFT JOIN (SELECT DISTINCT tender_no, institution_id FROM fact_tender_lines) USING (tender_no)
LEFT JOIN dim_suppliers USING (supplier_id)
LEFT JOIN money USING (supplier_id)
WHERE supplier_id IS NOT NULL
GROUP BY ALL

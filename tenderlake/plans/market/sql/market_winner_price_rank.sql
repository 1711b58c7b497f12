WITH ranked AS (
    SELECT *, least(rank() OVER (PARTITION BY tender_no, line_no ORDER BY unit_price), 4) AS place
    FROM fact_offer_lines
    WHERE reportable(unit_price) > 0
    QUALIFY count(*) OVER (PARTITION BY tender_no, line_no) >= 2
)
SELECT place::INT AS position, count(*) AS winners, count(*) / sum(count(*)) OVER () AS share
FROM ranked
SEMI JOIN fact_award_lines USING (tender_no, line_no, supplier_id)
GROUP BY place

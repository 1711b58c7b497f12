WITH ranked AS (
    SELECT *, least(rank() OVER (PARTITION BY tender_no, line_no ORDER BY price), 4) AS place
    FROM window_offers
    WHERE price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tender_no, line_no) >= 2
)
SELECT segment, place::INT AS position, count(*) AS winners,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM ranked
SEMI JOIN fact_award_lines USING (tender_no, line_no, supplier_id)
GROUP BY segment, place

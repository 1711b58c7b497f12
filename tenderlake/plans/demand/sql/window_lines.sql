SELECT *,
    (SELECT (max(published_on) - INTERVAL 12 MONTH)::DATE FROM fact_tender_lines) AS window_start,
    CASE WHEN unit_price > 0 THEN reportable(unit_price) END AS estimated_price
FROM catalogued_lines
WHERE published_on >= window_start

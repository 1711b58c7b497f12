SELECT count(*) AS awards, quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days, quantile_cont(days, 0.99) AS p99_days,
    avg((days > 90)::INT) AS share_over_90
FROM (
    SELECT (awarded_on - offered_on)::DOUBLE AS days
    FROM fact_award_lines
    JOIN fact_offer_lines USING (tender_no, line_no, offer_no)
)
WHERE days >= 0

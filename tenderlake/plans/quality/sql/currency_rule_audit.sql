WITH money(table_name, currency, fx_rate, line_amount) AS (
    SELECT 'fact_tender_lines', currency, fx_rate, line_amount FROM fact_tender_lines
    UNION ALL SELECT 'fact_offer_lines', currency, fx_rate, line_amount FROM fact_offer_lines
    UNION ALL SELECT 'fact_award_lines', currency, fx_rate, line_amount FROM fact_award_lines
)
SELECT table_name, currency, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS line_share,
    count(*) FILTER (fx_rate IS NULL OR fx_rate <= 0) AS without_rate,
    median(fx_rate) AS median_rate, sum(line_amount) AS stored_total,
    count(reportable(line_amount)) AS reportable_lines,
    sum(reportable(line_amount)) AS reportable_total
FROM money
GROUP BY table_name, currency

SELECT count(DISTINCT offer_no) AS offers, min(width) AS min_lines, max(width) AS max_lines,
    count(*) / nullif(count(DISTINCT offer_no), 0) AS mean_lines,
    min(line_amount) AS min_amount, max(line_amount) AS max_amount,
    avg(line_amount) AS mean_amount, median(line_amount) AS median_amount
FROM (SELECT *, count(*) OVER (PARTITION BY offer_no) AS width FROM fact_offer_lines)

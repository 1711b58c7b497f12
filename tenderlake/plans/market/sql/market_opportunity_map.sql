WITH lines AS (
    SELECT segment, segment_name,
        (
            SELECT count(*) FROM fact_offer_lines o
            WHERE o.tender_no = t.tender_no AND o.line_no = t.line_no
        ) AS offers
    FROM fact_tender_lines t
    JOIN dim_products p ON p.product_code = product_key(t.product_code)
    WHERE tender_no IN (SELECT tender_no FROM fact_offer_lines)
), segments AS (
    SELECT segment, segment_name, count(*) AS lines_published, avg(offers) AS offers_per_line,
        avg((offers = 0)::INT) AS share_without_offers
    FROM lines
    GROUP BY ALL
    HAVING count(*) >= 100
)
SELECT *, median(lines_published::DOUBLE) OVER () AS median_lines,
    median(offers_per_line) OVER () AS median_offers,
    lines_published >= median_lines AND offers_per_line <= median_offers AS opportunity
FROM segments

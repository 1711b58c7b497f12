WITH products AS (
    SELECT segment, product_code, coalesce(product_description, product_code) AS product,
        count(DISTINCT tender_no) FILTER (unit_price > 0) AS tenders,
        median(estimated_price) AS estimated
    FROM window_lines
    GROUP BY ALL
)
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY tenders DESC, product_code)::INT AS rank,
    product_code, product, tenders, estimated, offered, awarded, awarded / estimated - 1 AS change
FROM products
LEFT JOIN (SELECT product_code, median(price) AS offered FROM window_offers GROUP BY ALL)
    USING (product_code)
LEFT JOIN (SELECT product_code, median(price) AS awarded FROM window_awards GROUP BY ALL)
    USING (product_code)
WHERE tenders > 0
QUALIFY rank <= 15

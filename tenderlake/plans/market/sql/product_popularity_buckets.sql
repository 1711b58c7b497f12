SELECT ['1-2', '3-5', '6-25', '25+'][place] AS bucket, place AS position, count(*) AS products
FROM (
    SELECT CASE WHEN count(*) <= 2 THEN 1 WHEN count(*) <= 5 THEN 2 WHEN count(*) <= 25 THEN 3
        ELSE 4 END AS place
    FROM fact_offer_lines
    GROUP BY product_code
)
GROUP BY place

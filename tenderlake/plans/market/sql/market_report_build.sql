SELECT report,
    row_number() OVER (
        PARTITION BY report ORDER BY total DESC NULLS LAST, item NULLS LAST
    ) AS rank,
    item, label, total, suppliers
FROM (
    SELECT 'buyers' AS report, institution_id AS item, institution_name AS label,
        tenders AS total, suppliers
    FROM institution_activity
    UNION ALL
    SELECT 'products', product_code, left(coalesce(description, product_code), 40),
        count(*), count(DISTINCT supplier_id)
    FROM offered_products GROUP BY product_code, description
    UNION ALL
    SELECT 'segments', segment::VARCHAR, segment_name, offers, suppliers FROM offers_by_segment
    UNION ALL
    SELECT breakdown, category, NULL, row_count, NULL FROM size_and_procedure_counts
)

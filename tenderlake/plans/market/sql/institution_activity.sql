WITH publishing AS (
    SELECT institution_id, count(DISTINCT date_trunc('month', published_on)) AS active_months,
        count(DISTINCT tender_no) AS tenders
    FROM fact_tender_lines
    WHERE published_on IS NOT NULL
    GROUP BY institution_id
), awarding AS (
    SELECT institution_id, count(*) AS awards, count(DISTINCT supplier_id) AS suppliers,
        count(DISTINCT product_code) AS products
    FROM fact_award_lines
    GROUP BY institution_id
)
SELECT coalesce(p.institution_id, a.institution_id) AS institution_id, institution_name,
    active_months, tenders,
    ((200 * tenders + active_months) // (2 * active_months)) / 100 AS tenders_per_month,
    awards, suppliers, products
FROM publishing p
FULL JOIN awarding a ON a.institution_id IS NOT DISTINCT FROM p.institution_id
LEFT JOIN dim_institutions i ON i.institution_id = coalesce(p.institution_id, a.institution_id)

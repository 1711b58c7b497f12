SELECT row_number() OVER (ORDER BY estimated_amount DESC, tender_no)::INT AS rank, tender_no,
    min(tender_title) AS tender_title, min(t.published_on) AS published_on, estimated_amount,
    count(*) AS lines
FROM fact_tender_lines t
WHERE t.published_on >= DATE '2024-01-01'
GROUP BY tender_no, estimated_amount
QUALIFY rank <= 10

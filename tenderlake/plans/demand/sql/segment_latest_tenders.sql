WITH first_lines AS (
    SELECT * FROM window_lines
    JOIN dim_institutions USING (institution_id)
    QUALIFY row_number() OVER (PARTITION BY segment, tender_no ORDER BY line_no) = 1
)
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY published_on DESC, tender_no)::INT AS rank,
    tender_no, tender_title, institution_name, published_on, opens_on,
    reportable(l.estimated_amount) AS estimated_amount, tender_status
FROM first_lines l
QUALIFY rank <= 30

SELECT l.segment,
    row_number() OVER (
        PARTITION BY l.segment ORDER BY count(DISTINCT tender_no) DESC, institution_name
    )::INT AS rank,
    institution_name, count(DISTINCT tender_no) AS tenders, median(days) AS median_days
FROM window_lines l
JOIN dim_institutions USING (institution_id)
LEFT JOIN window_awards USING (tender_no, line_no)
GROUP BY l.segment, institution_name
QUALIFY rank <= 20

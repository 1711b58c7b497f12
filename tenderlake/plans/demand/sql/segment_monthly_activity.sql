SELECT segment, 'published' AS kind, date_trunc('month', published_on)::DATE AS month,
    count(DISTINCT tender_no) AS tenders
FROM window_lines
GROUP BY ALL
UNION ALL
SELECT segment, 'awarded', date_trunc('month', awarded_on)::DATE, count(DISTINCT tender_no)
FROM window_awards
GROUP BY ALL

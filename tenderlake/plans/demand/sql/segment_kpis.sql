SELECT segment, count(DISTINCT tender_no) AS tenders,
    (SELECT sum(amount) FROM window_awards a WHERE a.segment = l.segment) AS awarded_amount,
    (SELECT count(DISTINCT supplier_id) FROM window_offers o WHERE o.segment = l.segment)
        AS suppliers,
    (
        SELECT count(*) / nullif(count(DISTINCT (o.tender_no, o.line_no)), 0)
        FROM window_offers o WHERE o.segment = l.segment
    ) AS offers_per_line
FROM window_lines l
GROUP BY segment

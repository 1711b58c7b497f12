SELECT segment, offers, CASE WHEN offers = 8 THEN '8+' ELSE offers::VARCHAR END AS label,
    count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM (
    SELECT segment, least(count(*), 8)::INT AS offers
    FROM window_offers
    GROUP BY segment, tender_no, line_no
)
GROUP BY segment, offers

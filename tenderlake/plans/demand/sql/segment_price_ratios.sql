SELECT segment, award_ratio, offer_ratio, coalesce(compared, 0) AS awards
FROM (SELECT DISTINCT segment FROM window_lines)
LEFT JOIN (
    SELECT segment, median(ratio) AS award_ratio, count(*) AS compared
    FROM segment_award_ratio_lines GROUP BY segment
) USING (segment)
LEFT JOIN (
    SELECT segment, median(price / estimated_price) AS offer_ratio
    FROM window_offers GROUP BY segment
) USING (segment)

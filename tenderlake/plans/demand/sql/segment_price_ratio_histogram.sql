SELECT segment, (10 * least(floor(10 * ratio + 1e-9), 19) - 100)::INT AS from_percent,
    count(*) AS awards
FROM segment_award_ratio_lines
GROUP BY ALL

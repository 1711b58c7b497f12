SELECT segment, count(days) AS awards, quantile_cont(days, 0.25) AS p25_days,
    median(days) AS median_days, quantile_cont(days, 0.75) AS p75_days
FROM (SELECT DISTINCT segment FROM window_lines)
LEFT JOIN window_awards USING (segment)
GROUP BY segment

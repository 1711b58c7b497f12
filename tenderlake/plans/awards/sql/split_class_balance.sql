SELECT split, count(*) AS row_count, count(*) FILTER (won) AS won_count,
    avg(won::INT) AS won_share, greatest(won_share, 1 - won_share) AS majority_share,
    min(offered_on) AS first_offered_on, max(offered_on) AS last_offered_on
FROM chronological_split
GROUP BY split

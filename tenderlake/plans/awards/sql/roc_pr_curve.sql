WITH points AS (
    SELECT DISTINCT dense_rank() OVER down AS position, score AS threshold,
        count(*) FILTER (won) OVER down AS true_pos,
        count(*) FILTER (NOT won) OVER down AS false_pos
    FROM scored_test_rows
    WINDOW down AS (ORDER BY score DESC)
)
SELECT *, true_pos / nullif(max(true_pos) OVER (), 0) AS recall,
    false_pos / nullif(max(false_pos) OVER (), 0) AS false_pos_rate,
    true_pos / (true_pos + false_pos) AS precision
FROM points

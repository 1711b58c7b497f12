WITH areas AS (
    SELECT sum(step_right * (recall - step_up / 2)) AS roc_auc,
        sum(step_up * "precision") FILTER (step_right IS NOT NULL) AS average_precision
    FROM (
        SELECT *, recall - lag(recall, 1, 0) OVER along AS step_up,
            false_pos_rate - lag(false_pos_rate, 1, 0) OVER along AS step_right
        FROM roc_pr_curve
        WINDOW along AS (ORDER BY position)
    )
), classes AS (
    SELECT class AS won, count(*) FILTER (s.won = class) AS support,
        count(*) FILTER ((score > 0.5) = class) AS predicted,
        count(*) FILTER (s.won = class AND (score > 0.5) = class) AS correct,
        avg(((score > 0.5) = s.won)::INT) AS accuracy
    FROM (VALUES (TRUE), (FALSE)) c(class)
    LEFT JOIN scored_test_rows s ON TRUE
    GROUP BY class
)
SELECT won, support, predicted, correct, coalesce(correct / nullif(predicted, 0), 0) AS precision,
    coalesce(correct / nullif(support, 0), 0) AS recall,
    coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1,
    accuracy, roc_auc, average_precision
FROM classes, areas

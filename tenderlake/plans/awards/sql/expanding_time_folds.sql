WITH train AS (
    SELECT *, count(*) OVER () AS m, unnest([1, 2, 3, 4, 5]) AS fold
    FROM chronological_split
    WHERE split = 'train'
), roles AS (
    SELECT *, position <= m - (6 - fold) * (m // 6) AS fits,
        NOT fits AND position <= m - (5 - fold) * (m // 6) AS checks
    FROM train
    WHERE m >= 6
)
SELECT fold, count(*) FILTER (fits) AS fit_rows, count(*) FILTER (fits AND won) AS fit_won,
    count(*) FILTER (checks) AS check_rows, count(*) FILTER (checks AND won) AS check_won,
    max(offered_on) FILTER (fits) AS fit_until, min(offered_on) FILTER (checks) AS check_from,
    max(offered_on) FILTER (checks) AS check_until
FROM roles
GROUP BY fold

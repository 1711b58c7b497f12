WITH ranged AS (
    SELECT variable, form, x, min(x) OVER series AS low, max(x) OVER series AS high
    FROM supplier_matrix UNPIVOT (x FOR form IN (raw, transformed))
    WHERE variable IN ('lines', 'ticket', 'rivals', 'institutions')
    WINDOW series AS (PARTITION BY variable, form)
), binned AS (
    SELECT *,
        CASE WHEN low = high THEN 0 ELSE least(floor(40 * (x - low) / (high - low) + 1e-9), 39)
        END::INT AS bin
    FROM ranged
)
SELECT variable, form, bin, low + bin * (high - low) / 40 AS lower_edge, count(*) AS suppliers
FROM binned
GROUP BY ALL

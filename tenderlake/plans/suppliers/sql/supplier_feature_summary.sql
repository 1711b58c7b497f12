WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (supplier_id, supplier_size, supplier_type, geo_zone, one))::DOUBLE
    FROM (SELECT 1 AS one)
    LEFT JOIN supplier_features ON TRUE
)
SELECT feature, count(x) AS suppliers, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, median(x) AS p50, quantile_cont(x, 0.9) AS p90,
    quantile_cont(x, 0.99) AS p99, max(x) AS maximum
FROM measures UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
GROUP BY feature

WITH compared AS (
    SELECT supplier_id, variable, profile, raw AS value,
        median(raw) OVER (PARTITION BY profile, variable) AS profile_median,
        cume_dist() OVER (PARTITION BY variable ORDER BY raw) AS percentile
    FROM supplier_matrix
    JOIN rule_profiles USING (supplier_id)
    WHERE variable <> 'price'
)
SELECT *,
    (SELECT avg((raw <= profile_median)::INT) FROM supplier_matrix m WHERE m.variable = c.variable)
        AS median_percentile
FROM compared c

WITH boxes AS (
    SELECT profile, variable, count(*) AS members,
        list(raw) FILTER (raw > 0 OR variable IN ('success', 'rivals')) AS drawn,
        list_aggregate(drawn, 'quantile_cont', 0.25) AS q1,
        list_aggregate(drawn, 'quantile_cont', 0.75) AS q3
    FROM supplier_matrix
    JOIN rule_profiles USING (supplier_id)
    WHERE variable IN ('success', 'rivals', 'lines', 'ticket')
    GROUP BY profile, variable
)
SELECT profile, variable, len(drawn) AS suppliers,
    least(list_min([x FOR x IN drawn IF x >= q1 - 1.5 * (q3 - q1) - 1e-9]), q1) AS low_whisker,
    q1, list_median(drawn) AS median, q3,
    greatest(list_max([x FOR x IN drawn IF x <= q3 + 1.5 * (q3 - q1) + 1e-9]), q3) AS high_whisker
FROM boxes
WHERE 2 * len(drawn) >= members

SELECT v.*, CASE WHEN kinds > 1 THEN (transformed - mean) / deviation ELSE 0 END AS z
FROM supplier_variables v
JOIN (
    SELECT variable, avg(transformed) AS mean, stddev_pop(transformed) AS deviation,
        count(DISTINCT transformed) AS kinds
    FROM supplier_variables
    WHERE established
    GROUP BY variable
) USING (variable)

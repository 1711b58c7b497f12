SELECT *,
    CASE
        WHEN variable IN ('lines', 'rivals', 'ticket') THEN ln(1 + greatest(raw, 0))
        WHEN variable IN ('segments', 'institutions') THEN ln(greatest(raw, 1))
        WHEN variable = 'price' THEN ln(raw)
        ELSE raw
    END AS transformed
FROM (
    SELECT supplier_id, lines_resolved >= 5 AS established,
        unnest(['lines', 'segments', 'institutions', 'success', 'rivals', 'price', 'ticket'])
            AS variable,
        unnest([
            lines_offered, segments, coalesce(institutions, 1), lines_won / lines_resolved,
            mean_rivals, greatest(0.25, least(4, coalesce(median_relative_price, 1))),
            CASE WHEN lines_won > 0 THEN awarded_amount / lines_won ELSE 0 END
        ]) AS raw
    FROM supplier_features
    WHERE lines_resolved > 0
)

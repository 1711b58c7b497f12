WITH sizes AS (
    SELECT segment, supplier_size, sum(amount) AS amount, count(DISTINCT supplier_id) AS suppliers
    FROM window_awards
    JOIN dim_suppliers USING (supplier_id)
    WHERE supplier_size IN ('Microemprendedor', 'Pequeña', 'Mediana', 'Grande')
    GROUP BY ALL
), totals AS (
    SELECT segment, nullif(sum(amount), 0) AS total,
        coalesce(sum(amount) FILTER (supplier_size <> 'Grande'), 0) AS sme
    FROM sizes
    GROUP BY segment
)
SELECT sizes.*, amount / total AS share, sme / total AS sme_share
FROM sizes
JOIN totals USING (segment)

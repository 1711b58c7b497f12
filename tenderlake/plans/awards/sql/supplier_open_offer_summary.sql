SELECT supplier_id, supplier_name, count(*) AS open_offers,
    count(*) FILTER (priority = 'high') AS high, count(*) FILTER (priority = 'medium') AS medium,
    count(*) FILTER (priority = 'low') AS low, median(probability) AS median_probability
FROM ranked_open_offers
WHERE supplier_id IS NOT NULL
GROUP BY ALL

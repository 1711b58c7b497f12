SELECT profile, size AS supplier_size, count(*) FILTER (p.supplier_size = size) AS suppliers,
    suppliers / count(*) AS share_of_known,
    suppliers / nullif(sum(suppliers) OVER (PARTITION BY profile), 0) AS share_of_regular
FROM rule_profiles p, (VALUES ('Microemprendedor'), ('Pequeña'), ('Mediana'), ('Grande')) s(size)
WHERE p.supplier_size IS NOT NULL
GROUP BY profile, size

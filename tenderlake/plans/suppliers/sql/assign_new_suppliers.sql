SELECT supplier_id, profile, sqrt(sum((z - mean_z) ** 2)) AS distance
FROM scaled_variables
JOIN profile_z_means USING (variable)
WHERE NOT established
GROUP BY supplier_id, profile
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY distance, profile) = 1

SELECT population, count(supplier_id) AS suppliers,
    coalesce(sum(f.lines_offered), 0)::BIGINT AS lines_offered,
    coalesce(sum(f.lines_offered), 0) / sum(sum(f.lines_offered)) OVER () AS line_share
FROM (VALUES ('segmented', TRUE), ('occasional', FALSE)) p(population, established)
LEFT JOIN supplier_features f ON established = (lines_resolved >= 5)
GROUP BY population

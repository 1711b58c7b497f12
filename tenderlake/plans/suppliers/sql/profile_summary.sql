SELECT profile,
    list_position(['generalist', 'focused', 'niche', 'no_awards'], profile) AS position,
    count(DISTINCT supplier_id) AS suppliers,
    median(raw) FILTER (variable = 'lines') AS median_lines,
    median(raw) FILTER (variable = 'segments') AS median_segments,
    median(raw) FILTER (variable = 'institutions') AS median_institutions,
    median(raw) FILTER (variable = 'success') AS median_success,
    median(raw) FILTER (variable = 'rivals') AS median_rivals,
    median(raw) FILTER (variable = 'price') AS median_price,
    median(raw) FILTER (variable = 'ticket') AS median_ticket,
    sum(p.awarded_amount) FILTER (variable = 'lines') AS awarded_amount,
    sum(p.awarded_amount) / nullif(sum(sum(p.awarded_amount)) OVER (), 0) AS amount_share
FROM supplier_matrix
JOIN rule_profiles p USING (supplier_id)
GROUP BY profile

SELECT segment, segment_name, count(*) AS lines,
    row_number() OVER (ORDER BY count(*) DESC, segment)::INT AS rank,
    (SELECT max(published_on) FROM fact_tender_lines) AS latest_published_on
FROM catalogued_lines
GROUP BY segment, segment_name

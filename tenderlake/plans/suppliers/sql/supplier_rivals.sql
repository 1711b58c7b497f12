WITH bids AS (
    SELECT DISTINCT tender_no, line_no, supplier_id,
        EXISTS (
            FROM fact_award_lines a WHERE a.tender_no = o.tender_no AND a.line_no = o.line_no
        ) AS resolved,
        EXISTS (
            FROM fact_award_lines a
            WHERE a.tender_no = o.tender_no AND a.line_no = o.line_no
                AND a.supplier_id = o.supplier_id
        ) AS won
    FROM fact_offer_lines o
), pairs AS (
    SELECT own.supplier_id, rival.supplier_id AS rival_id, count(*) AS shared_lines,
        count(*) FILTER (own.resolved) AS resolved_lines,
        count(*) FILTER (own.won) AS won_lines,
        count(*) FILTER (rival.won) AS rival_won_lines
    FROM bids own JOIN bids rival USING (tender_no, line_no)
    WHERE own.supplier_id <> rival.supplier_id
    GROUP BY own.supplier_id, rival.supplier_id
)
SELECT pairs.supplier_id,
    CAST(row_number() OVER (
        PARTITION BY pairs.supplier_id ORDER BY shared_lines DESC, rival_id
    ) AS INTEGER) AS rank,
    rival_id, listed.supplier_name AS rival_name,
    shared_lines, resolved_lines, won_lines, rival_won_lines,
    count(*) OVER (PARTITION BY pairs.supplier_id) AS rivals
FROM pairs LEFT JOIN dim_suppliers listed ON listed.supplier_id = rival_id
QUALIFY rank <= 10

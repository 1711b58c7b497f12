SELECT segment,
    row_number() OVER (
        PARTITION BY segment ORDER BY sum(a.amount) DESC, supplier_name, supplier_size
    )::INT AS rank,
    supplier_name, supplier_size, count(DISTINCT tender_no) AS tenders_won, sum(a.amount) AS amount
FROM window_awards a
JOIN dim_suppliers USING (supplier_id)
GROUP BY segment, supplier_name, supplier_size
QUALIFY rank <= 15

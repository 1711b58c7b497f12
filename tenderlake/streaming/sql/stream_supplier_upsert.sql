SELECT * REPLACE (read_date(registered_on) AS registered_on) FROM latest_suppliers

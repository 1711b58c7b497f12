SELECT segment, tender_no, line_no, offer_no, estimated_price, price,
    price / estimated_price AS ratio
FROM window_awards
WHERE ratio IS NOT NULL

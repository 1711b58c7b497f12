SELECT offer_no, line_no, offered_on, won,
    row_number() OVER (ORDER BY offered_on, offer_no, line_no) AS position,
    CASE WHEN position <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'test' END AS split
FROM training_set

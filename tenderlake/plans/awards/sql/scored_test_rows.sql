SELECT c.won, score
FROM candidate_offers c
JOIN chronological_split USING (offer_no, line_no)
WHERE split = 'test'

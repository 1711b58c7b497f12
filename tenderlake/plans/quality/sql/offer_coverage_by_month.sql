WITH months AS (
    SELECT strftime(published_on, '%Y-%m') AS month, count(DISTINCT tender_no) AS tenders,
        count(DISTINCT tender_no) FILTER (tender_no IN (SELECT tender_no FROM fact_offer_lines))
            AS with_offers
    FROM fact_tender_lines
    GROUP BY 1
)
SELECT *, with_offers / tenders AS coverage,
    sum(with_offers) OVER () / sum(tenders) OVER () AS overall_coverage
FROM months

WITH texts AS (
    SELECT 'stg_tender_lines' AS table_name, column_name, period, raw
    FROM stg_tender_lines UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (quantity, unit_price, fx_rate, reserved_amount)
    )
    UNION ALL SELECT 'stg_offer_lines', column_name, period, raw
    FROM stg_offer_lines UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (quantity, unit_price, fx_rate)
    )
    UNION ALL SELECT 'stg_award_lines', column_name, period, raw
    FROM stg_award_lines UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (quantity, unit_price, fx_rate)
    )
    UNION ALL SELECT 'stg_tenders', 'estimated_amount', period, estimated_amount FROM stg_tenders
    UNION ALL SELECT 'stg_awards', 'line_amount', period, line_amount FROM stg_awards
)
SELECT table_name, column_name, period, count(*) AS row_count,
    count(*) FILTER (raw IS NULL) AS "nulls",
    count(raw) FILTER (number IS NULL) AS unreadable,
    count(*) FILTER (number <= 0) AS not_positive,
    count(*) FILTER (number > 0) AS positive,
    min(number) AS smallest, max(number) AS largest
FROM (SELECT *, read_number(raw) AS number FROM texts)
GROUP BY ALL

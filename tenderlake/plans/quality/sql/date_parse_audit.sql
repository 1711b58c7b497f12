WITH texts(table_name, column_name, period, raw) AS (
    SELECT 'stg_institutions', 'joined_on', period, joined_on FROM stg_institutions
    UNION ALL SELECT 'stg_suppliers', 'registered_on', period, registered_on FROM stg_suppliers
    UNION ALL SELECT 'stg_tenders', 'published_on', period, published_on FROM stg_tenders
    UNION ALL SELECT 'stg_tenders', 'opens_on', period, opens_on FROM stg_tenders
    UNION ALL SELECT 'stg_offers', 'offered_on', period, offered_on FROM stg_offers
    UNION ALL SELECT 'stg_awards', 'awarded_on', period, awarded_on FROM stg_awards
), parsed AS (
    SELECT *, read_date(raw) AS day, regexp_matches(raw, '^ *\d{4}') AS year_leads FROM texts
)
SELECT table_name, column_name, period, count(*) AS row_count,
    count(*) FILTER (raw IS NULL) AS "nulls",
    count(day) FILTER (year_leads) AS year_first,
    count(day) FILTER (NOT year_leads) AS day_first,
    count(raw) FILTER (day IS NULL) AS unreadable,
    min(day) AS first_date, max(day) AS last_date
FROM parsed
GROUP BY ALL

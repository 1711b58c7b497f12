WITH seen AS (
    SELECT left(trim(product_code, ' '), 16) AS code, nullif(trim(description, ' '), '') AS wording
    FROM (
        SELECT product_code, description FROM stg_tender_lines
        UNION ALL SELECT product_code, NULL FROM stg_offer_lines
        UNION ALL SELECT product_code, NULL FROM stg_awards
        UNION ALL SELECT product_code, NULL FROM stg_award_lines
    )
), usual AS (
    SELECT code, wording
    FROM seen
    WHERE regexp_full_match(code, '\d{16}')
    GROUP BY code, wording
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(wording) DESC, wording) = 1
)
SELECT code::BIGINT AS product_code, left(wording, 500) AS description,
    left(code, 2)::INT AS segment, segment_name
FROM usual
LEFT JOIN segment_names ON segment_code = left(code, 2)

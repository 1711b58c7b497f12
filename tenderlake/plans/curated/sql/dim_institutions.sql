SELECT institution_id, institution_name, geo_zone, read_date(i.joined_on) AS joined_on,
    (
        SELECT count(DISTINCT supplier_id) FROM fact_award_lines a
        WHERE a.institution_id = i.institution_id
    ) AS awarded_suppliers
FROM stg_institutions i
QUALIFY row_number() OVER (
    PARTITION BY institution_id
    ORDER BY period DESC, institution_name DESC, geo_zone DESC, i.joined_on DESC
) = 1

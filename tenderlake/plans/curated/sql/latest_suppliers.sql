SELECT * FROM stg_suppliers
QUALIFY row_number() OVER (
    PARTITION BY supplier_id
    ORDER BY period DESC, supplier_name DESC, supplier_type DESC, supplier_size DESC,
        geo_zone DESC, registered_on DESC
) = 1

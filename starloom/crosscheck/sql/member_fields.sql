-- One row per landed record and raw field of its customer, seller and product, with null as empty.
-- uses: record_fields as raw, typed
SELECT
    CASE split_part(field_name, '_', 1) WHEN 'customer' THEN 'dim_customer' WHEN 'seller' THEN 'dim_seller'
        ELSE 'dim_product' END AS table_name,
    CASE table_name WHEN 'dim_customer' THEN customer_id WHEN 'dim_seller' THEN seller_id
        ELSE product_id END AS member_id,
    place,
    is_rejected,
    field_name,
    coalesce(raw_value, '') AS raw_value
FROM (
    FROM sale_records
    UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (COLUMNS('^(customer_|seller_|product_|pet_category)')))
)
JOIN typed USING (file_name, row_num)

-- uses: record_fields as raw, typed
SELECT table_name, key_value, count(DISTINCT source) AS identity_count, count(*) AS record_count
FROM (
    SELECT
        'dim_store' AS table_name,
        store_key AS key_value,
        [concat(store_name), concat(store_phone), concat(store_email)] AS source
    FROM typed
    UNION ALL
    SELECT
        'dim_supplier',
        typed.supplier_email,
        IF(raw.supplier_email <> '', ['email', raw.supplier_email], ['name', concat(raw.supplier_name)])
    FROM typed JOIN raw USING (file_name, row_num)
)
GROUP BY ALL
HAVING identity_count > 1

-- The six members that each fact names.
SELECT sale_id, table_name, key_value
FROM (
    SELECT
        sale_id, date_key::TEXT AS dim_date, customer_id::TEXT AS dim_customer, seller_id::TEXT AS dim_seller,
        product_id::TEXT AS dim_product, store_key AS dim_store, supplier_email AS dim_supplier
    FROM fact_sales
)
UNPIVOT (key_value FOR table_name IN (dim_date, dim_customer, dim_seller, dim_product, dim_store, dim_supplier))

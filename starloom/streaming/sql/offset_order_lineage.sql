-- For topics in which no field that is read holds an array, an object or a boolean.
-- uses: message_fields as raw, sales
SELECT
    table_name,
    key_value,
    topic_partition,
    msg_offset,
    CASE WHEN table_name = 'fact_sales' THEN sale_quantity END AS sale_quantity,
    CASE WHEN table_name = 'fact_sales' THEN sale_total_price END AS sale_total_price
FROM (
    SELECT
        topic_partition, msg_offset, sale_quantity, sale_total_price, sale_id::TEXT AS fact_sales,
        date_key::TEXT AS dim_date, customer_id::TEXT AS dim_customer, seller_id::TEXT AS dim_seller,
        product_id::TEXT AS dim_product, store_key AS dim_store, supplier_email AS dim_supplier
    FROM sales
)
UNPIVOT (
    key_value FOR table_name IN (dim_date, dim_customer, dim_seller, dim_product, dim_store, dim_supplier, fact_sales)
)
WINDOW writers AS (PARTITION BY table_name, key_value)
QUALIFY (msg_offset, topic_partition) = CASE table_name
    WHEN 'dim_date' THEN min((msg_offset, topic_partition)) OVER writers
    ELSE max((msg_offset, topic_partition)) OVER writers
END

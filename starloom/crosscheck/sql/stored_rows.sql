-- The rows of all seven stored tables, each as its key and its whole content.
SELECT 'dim_date' AS table_name, date_key::TEXT AS key_value, to_json(r)::TEXT AS content FROM dim_date r
UNION ALL SELECT 'dim_customer', customer_id::TEXT, to_json(r)::TEXT FROM dim_customer r
UNION ALL SELECT 'dim_seller', seller_id::TEXT, to_json(r)::TEXT FROM dim_seller r
UNION ALL SELECT 'dim_product', product_id::TEXT, to_json(r)::TEXT FROM dim_product r
UNION ALL SELECT 'dim_store', store_key, to_json(r)::TEXT FROM dim_store r
UNION ALL SELECT 'dim_supplier', supplier_email, to_json(r)::TEXT FROM dim_supplier r
UNION ALL SELECT 'fact_sales', sale_id::TEXT, to_json(r)::TEXT FROM fact_sales r

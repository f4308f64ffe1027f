-- The winning rows of the feed in all seven tables, each as its key and its whole content.
-- uses: latest_dates, latest_customers, latest_sellers, latest_products, latest_stores, latest_suppliers, latest_facts
SELECT 'dim_date' AS table_name, date_key::TEXT AS key_value, to_json(r)::TEXT AS content FROM latest_dates r
UNION ALL SELECT 'dim_customer', customer_id::TEXT, to_json(r)::TEXT FROM latest_customers r
UNION ALL SELECT 'dim_seller', seller_id::TEXT, to_json(r)::TEXT FROM latest_sellers r
UNION ALL SELECT 'dim_product', product_id::TEXT, to_json(r)::TEXT FROM latest_products r
UNION ALL SELECT 'dim_store', store_key, to_json(r)::TEXT FROM latest_stores r
UNION ALL SELECT 'dim_supplier', supplier_email, to_json(r)::TEXT FROM latest_suppliers r
UNION ALL SELECT 'fact_sales', sale_id::TEXT, to_json(r)::TEXT FROM latest_facts r

-- uses: stored_rows
WITH rules (table_name, column_name) AS (
    VALUES ('dim_date', 'date_key'), ('dim_date', 'full_date'), ('dim_customer', 'customer_id'),
        ('dim_seller', 'seller_id'), ('dim_product', 'product_id'), ('dim_store', 'store_key'),
        ('dim_supplier', 'supplier_email'), ('fact_sales', 'sale_id')
),
tallies AS (
    SELECT table_name, false AS is_date, key_value, count(*) AS holders FROM stored_rows GROUP BY ALL
    UNION ALL
    SELECT 'dim_date', true, full_date::TEXT, count(*) FROM dim_date GROUP BY full_date
)
SELECT
    rules.table_name,
    column_name,
    coalesce(sum(holders), 0)::BIGINT AS row_count,
    count(key_value) AS distinct_values,
    coalesce(sum(holders) FILTER (key_value IS NULL), 0)::BIGINT AS null_rows,
    count(key_value) FILTER (holders > 1) AS repeated_values,
    null_rows = 0 AND repeated_values = 0 AS is_valid
FROM rules
LEFT JOIN tallies ON tallies.table_name = rules.table_name AND is_date = (column_name = 'full_date')
GROUP BY rules.table_name, column_name

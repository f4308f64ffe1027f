-- uses: stored_rows
WITH declared AS (
    SELECT 'dim_date' AS table_name, list(column_name) AS names FROM (DESCRIBE dim_date)
    UNION ALL SELECT 'dim_customer', list(column_name) FROM (DESCRIBE dim_customer)
    UNION ALL SELECT 'dim_seller', list(column_name) FROM (DESCRIBE dim_seller)
    UNION ALL SELECT 'dim_product', list(column_name) FROM (DESCRIBE dim_product)
    UNION ALL SELECT 'dim_store', list(column_name) FROM (DESCRIBE dim_store)
    UNION ALL SELECT 'dim_supplier', list(column_name) FROM (DESCRIBE dim_supplier)
    UNION ALL SELECT 'fact_sales', list(column_name) FROM (DESCRIBE fact_sales)
)
SELECT
    table_name,
    column_name,
    CAST(place AS INTEGER) AS column_position,
    place = 1 AS is_key,
    place = 1 OR table_name = 'dim_date' OR (table_name = 'fact_sales' AND place <= 7) AS is_required,
    count(content) AS row_count,
    count(*) FILTER (json_type(content, column_name) = 'NULL') AS null_count
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM declared)
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name, column_name, place

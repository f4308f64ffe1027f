-- uses: message_fields as raw, sales
SELECT table_name, member_id, min(appended_at) AS first_seen, max(appended_at) AS last_seen, count(*) AS message_count
FROM (
    SELECT 'dim_customer' AS table_name, customer_id AS member_id, appended_at
    FROM sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'dim_seller', seller_id, appended_at FROM sales ANTI JOIN dim_seller USING (seller_id)
    UNION ALL SELECT 'dim_product', product_id, appended_at FROM sales ANTI JOIN dim_product USING (product_id)
)
GROUP BY ALL

SELECT
    year_num,
    month_num,
    product_category,
    count(*) AS sale_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
    sum(sale_total_price)::DOUBLE / count(sale_total_price) AS average_total
FROM fact_sales LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_product USING (product_id)
GROUP BY ALL

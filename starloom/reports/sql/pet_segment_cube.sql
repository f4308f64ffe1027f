SELECT
    grouping(country, pet_type, product_category)::INTEGER AS rolled_up,
    country,
    pet_type,
    product_category,
    count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM fact_sales LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (country, pet_type, product_category)
HAVING count(*) > 0

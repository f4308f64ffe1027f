SELECT
    product_id,
    product_category,
    (row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id))::INTEGER AS revenue_rank,
    product_name,
    quantity,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY product_category), 0)::DOUBLE AS revenue_share
FROM (
    SELECT
        product_id,
        coalesce(sum(sale_quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
    FROM fact_sales
    WHERE product_id <> 0
    GROUP BY product_id
)
JOIN dim_product USING (product_id)
QUALIFY revenue_rank <= 10

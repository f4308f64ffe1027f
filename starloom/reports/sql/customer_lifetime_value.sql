SELECT
    *,
    (1 + 10 * (row_number() OVER (ORDER BY revenue DESC, customer_id) - 1) // count(*) OVER ())::INTEGER
        AS revenue_decile
FROM (
    SELECT
        customer_id,
        count(sale_id) AS sale_count,
        count(DISTINCT nullif(product_id, 0)) AS product_count,
        coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
        min(nullif(full_date, DATE '1970-01-01')) AS first_date,
        max(nullif(full_date, DATE '1970-01-01')) AS last_date
    FROM dim_customer LEFT JOIN fact_sales USING (customer_id) LEFT JOIN dim_date USING (date_key)
    WHERE customer_id <> 0
    GROUP BY customer_id
)

SELECT
    supplier_email,
    supplier_name,
    count(sale_id) AS sale_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT store_key) AS store_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
    median((sale_total_price * 100)::BIGINT) / 100 AS median_total,
    any_value(average_rating) AS average_rating
FROM dim_supplier
LEFT JOIN fact_sales USING (supplier_email)
LEFT JOIN (
    SELECT supplier_email, avg(product_rating) AS average_rating
    FROM (SELECT DISTINCT supplier_email, product_id FROM fact_sales) JOIN dim_product USING (product_id)
    -- Parquet statistics leave NaN out, so DuckDB may take the range for granted.
    WHERE isfinite(product_rating) AND product_rating BETWEEN 1 AND 5
    GROUP BY supplier_email
) USING (supplier_email)
GROUP BY supplier_email, supplier_name

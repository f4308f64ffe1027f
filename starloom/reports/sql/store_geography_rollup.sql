SELECT
    (3 - grouping(store_country) - grouping(store_state) - grouping(store_city))::INTEGER AS rollup_level,
    store_country,
    store_state,
    store_city,
    count(*) AS sale_count,
    count(DISTINCT store_key) AS store_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM fact_sales LEFT JOIN dim_store USING (store_key)
GROUP BY ROLLUP (store_country, store_state, store_city)
HAVING count(*) > 0

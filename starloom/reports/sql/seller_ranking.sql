-- uses: dated_sales
WITH yearly AS (
    SELECT
        year_num,
        seller_id,
        country,
        count(*) AS sale_count,
        coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
    FROM dated_sales JOIN dim_seller USING (seller_id)
    WHERE seller_id <> 0
    GROUP BY ALL
)
SELECT
    yearly.*,
    rank() OVER (PARTITION BY yearly.year_num, yearly.country ORDER BY yearly.revenue DESC) AS country_rank,
    earlier.revenue AS previous_revenue
FROM yearly
LEFT JOIN yearly AS earlier ON earlier.seller_id = yearly.seller_id AND earlier.year_num = yearly.year_num - 1

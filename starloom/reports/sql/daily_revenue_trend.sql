-- uses: dated_sales
WITH daily AS (
    SELECT full_date, count(sale_id) AS sale_count, coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
        FROM dated_sales
    )
    LEFT JOIN dated_sales USING (full_date)
    GROUP BY full_date
)
SELECT
    *,
    (sum(revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING))::DECIMAL(24, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DECIMAL(24, 2) AS revenue_ytd,
    lag(revenue, 364) OVER (ORDER BY full_date) AS revenue_year_ago
FROM daily

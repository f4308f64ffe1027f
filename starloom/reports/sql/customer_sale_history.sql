-- uses: dated_sales
SELECT
    sale_id,
    customer_id,
    full_date,
    row_number() OVER history AS sale_num,
    (full_date - lag(full_date) OVER history)::INTEGER AS days_since_previous,
    coalesce(sum(sale_total_price) OVER history, 0)::DECIMAL(24, 2) AS running_revenue
FROM dated_sales
WHERE customer_id <> 0
WINDOW history AS (PARTITION BY customer_id ORDER BY full_date, sale_id)

-- uses: dated_sales
WITH purchases AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM dated_sales
    WHERE customer_id <> 0
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

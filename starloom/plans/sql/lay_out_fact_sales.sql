SELECT 'date' AS lookup_kind, * FROM fact_sales
WHERE date_key IN (SELECT date_key FROM dim_date WHERE year_num = 2023 AND month_num = 3)
UNION ALL
SELECT 'customer', * FROM fact_sales
WHERE customer_id = (
    SELECT customer_id FROM fact_sales WHERE customer_id <> 0 GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1
)

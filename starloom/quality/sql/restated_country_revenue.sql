-- uses: record_fields as raw, sales
SELECT
    sold_country,
    current_country,
    count(*) AS sale_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM (
    SELECT
        nullif(customer_country, '') AS sold_country,
        first_value(sold_country) OVER (PARTITION BY customer_id ORDER BY place DESC) AS current_country,
        sale_total_price
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY place DESC) = 1
)
GROUP BY ALL

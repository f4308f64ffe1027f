-- uses: record_fields as raw, latest_facts
WITH entries AS (
    SELECT
        year_num, month_num, sale_total_price,
        true AS is_before, sale_id NOT IN (SELECT sale_id FROM latest_facts) AS is_after
    FROM fact_sales LEFT JOIN dim_date USING (date_key)
    UNION ALL
    SELECT (date_key // 10000)::SMALLINT, (date_key // 100 % 100)::SMALLINT, sale_total_price, false, true
    FROM latest_facts
)
SELECT
    year_num,
    month_num,
    count(*) FILTER (is_before) AS sales_before,
    coalesce(sum(sale_total_price) FILTER (is_before), 0)::DECIMAL(24, 2) AS revenue_before,
    count(*) FILTER (is_after) AS sales_after,
    coalesce(sum(sale_total_price) FILTER (is_after), 0)::DECIMAL(24, 2) AS revenue_after
FROM entries
GROUP BY ALL

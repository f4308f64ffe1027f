-- uses: record_fields as raw, typed
SELECT
    file_name,
    count(*) AS record_count,
    count(*) FILTER (outcome = 'rejected') AS rejected_records,
    count(*) FILTER (outcome = 'missing') AS missing_records,
    count(*) FILTER (outcome = 'equal') AS equal_records,
    count(*) FILTER (outcome = 'different') AS different_records,
    coalesce(sum(gap) FILTER (outcome = 'different'), 0)::DECIMAL(24, 2) AS revenue_gap
FROM (
    SELECT
        file_name,
        coalesce(r.sale_total_price, 0) - coalesce(f.sale_total_price, 0) AS gap,
        CASE
            WHEN is_rejected THEN 'rejected'
            WHEN f.sale_id IS NULL THEN 'missing'
            WHEN r.sale_quantity IS NOT DISTINCT FROM f.sale_quantity
                AND r.sale_total_price IS NOT DISTINCT FROM f.sale_total_price THEN 'equal'
            ELSE 'different'
        END AS outcome
    FROM typed AS r LEFT JOIN fact_sales AS f ON f.sale_id = r.sale_id
)
GROUP BY file_name

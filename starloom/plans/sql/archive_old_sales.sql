-- uses: dated_sales, fact_references, stored_rows
WITH aged AS (
    SELECT sale_id, sale_id IN (SELECT sale_id FROM dated_sales WHERE full_date < '2022-01-01') AS is_old
    FROM fact_sales
), uses AS (
    SELECT table_name, key_value, is_old FROM fact_references JOIN aged USING (sale_id)
    UNION ALL
    SELECT 'fact_sales', sale_id::TEXT, is_old FROM aged
)
SELECT
    table_name,
    key_value,
    coalesce(bool_or(NOT is_old), true) AS is_live,
    coalesce(bool_or(is_old), false) AS is_archived
FROM stored_rows LEFT JOIN uses USING (table_name, key_value)
GROUP BY ALL

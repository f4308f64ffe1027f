-- uses: fact_references, stored_rows, star_tables
WITH missing AS (
    SELECT DISTINCT
        table_name,
        key_value,
        IF(regexp_full_match(key_value, '\d{1,8}'), try_strptime(lpad(key_value, 8, '0'), '%Y%m%d'), NULL) AS day
    FROM fact_references ANTI JOIN stored_rows USING (table_name, key_value)
),
vetted AS (
    SELECT table_name, table_name != 'dim_date' OR (day IS NOT NULL AND full_date IS NULL) AS is_added
    FROM missing LEFT JOIN (SELECT DISTINCT full_date FROM dim_date) ON full_date = day
)
SELECT
    table_name,
    (SELECT count(*) FROM stored_rows WHERE table_name = star_tables.table_name) AS rows_before,
    (SELECT count(*) FROM vetted WHERE table_name = star_tables.table_name AND is_added) AS rows_added,
    (SELECT count(*) FROM vetted WHERE table_name = star_tables.table_name AND NOT is_added) AS still_missing
FROM star_tables
WHERE table_name != 'fact_sales'

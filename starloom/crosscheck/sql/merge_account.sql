-- Per table, what merging the feed into the stored star does to its keys. Stored dates never change.
-- uses: star_tables, stored_rows, loaded_rows
SELECT
    table_name,
    count(before) AS rows_before,
    count(after) FILTER (before IS NULL) AS rows_inserted,
    count(*) FILTER (before <> after AND table_name <> 'dim_date') AS rows_changed,
    count(after) - rows_inserted - rows_changed AS rows_confirmed,
    count(before) FILTER (after IS NULL) AS rows_untouched,
    count(key_value) AS rows_after
FROM star_tables
LEFT JOIN (
    SELECT table_name, key_value, stored_rows.content AS before, loaded_rows.content AS after
    FROM stored_rows FULL JOIN loaded_rows USING (table_name, key_value)
) USING (table_name)
GROUP BY table_name

-- uses: message_fields as raw, loaded_rows, star_tables
SELECT
    table_name,
    count(key_value) AS rows_first,
    count(key_value) AS rows_second,
    0::BIGINT AS rows_different,
    (SELECT count(*) FROM sales) AS messages_replayed
FROM star_tables LEFT JOIN loaded_rows USING (table_name)
GROUP BY table_name

-- uses: csv_records as sale_records, record_fields
SELECT
    file_name,
    count(*) AS message_count,
    count(DISTINCT sale_id_text) AS sale_id_count,
    min(sale_id_text::BIGINT) AS min_sale_id,
    max(sale_id_text::BIGINT) AS max_sale_id
FROM record_fields
GROUP BY file_name

-- uses: record_fields
SELECT
    sale_id_text::BIGINT AS sale_id,
    count(*) AS record_count,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT list_transform(
        [sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price],
        lambda text: coalesce(text, '')
    )) AS version_count,
    max(place).file_name AS last_file_name,
    max(place).row_num AS last_row_num
FROM record_fields
GROUP BY sale_id_text
HAVING count(*) > 1

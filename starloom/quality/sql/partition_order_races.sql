-- uses: message_fields as raw, sales
SELECT
    sale_id,
    count(*) AS partition_count,
    count(DISTINCT {'quantity': sale_quantity, 'total': sale_total_price}) AS outcome_count,
    min(sale_total_price) AS min_total,
    max(sale_total_price) AS max_total
FROM (FROM sales QUALIFY row_number() OVER (PARTITION BY sale_id, topic_partition ORDER BY msg_offset DESC) = 1)
GROUP BY sale_id
HAVING outcome_count > 1

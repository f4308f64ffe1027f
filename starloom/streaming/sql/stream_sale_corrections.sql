-- uses: message_fields as raw, sales
SELECT
    sale_id,
    o.topic_partition AS old_partition,
    o.msg_offset AS old_offset,
    n.topic_partition AS new_partition,
    n.msg_offset AS new_offset,
    o.sale_total_price AS old_total,
    n.sale_total_price AS new_total
FROM sales AS o JOIN sales AS n USING (sale_id)
WHERE sale_id <> 0 AND o.stream_sale_id IS NOT NULL AND n.stream_sale_id IS NOT NULL
    AND o.place < n.place AND n.appended_at <= o.appended_at + INTERVAL 24 HOURS
    AND o.sale_total_price IS DISTINCT FROM n.sale_total_price

-- uses: message_fields as raw, sales
SELECT
    topic_partition,
    msg_offset,
    appended_at,
    product_id,
    lag(product_price) OVER (PARTITION BY product_id ORDER BY place) AS old_price,
    product_price AS new_price
FROM sales
WHERE product_id <> 0 AND isfinite(product_price) AND product_price > 0
QUALIFY old_price <> new_price

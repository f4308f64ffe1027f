-- uses: message_fields as raw, latest_products
SELECT * FROM dim_product ANTI JOIN latest_products USING (product_id)
UNION ALL
SELECT * FROM latest_products

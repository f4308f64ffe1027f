-- uses: message_fields as raw, latest_facts
SELECT
    n.sale_id,
    CASE WHEN o.sale_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN o.sale_id IS NOT NULL THEN concat_ws(',',
        CASE WHEN o.date_key <> n.date_key THEN 'date_key' END,
        CASE WHEN o.customer_id <> n.customer_id THEN 'customer_id' END,
        CASE WHEN o.seller_id <> n.seller_id THEN 'seller_id' END,
        CASE WHEN o.product_id <> n.product_id THEN 'product_id' END,
        CASE WHEN o.store_key <> n.store_key THEN 'store_key' END,
        CASE WHEN o.supplier_email <> n.supplier_email THEN 'supplier_email' END,
        CASE WHEN o.sale_quantity IS DISTINCT FROM n.sale_quantity THEN 'sale_quantity' END,
        CASE WHEN o.sale_total_price IS DISTINCT FROM n.sale_total_price THEN 'sale_total_price' END
    ) END AS changed_columns,
    o.sale_total_price AS old_total,
    n.sale_total_price AS new_total
FROM latest_facts AS n
LEFT JOIN fact_sales AS o ON o.sale_id = n.sale_id
WHERE changed_columns IS DISTINCT FROM ''

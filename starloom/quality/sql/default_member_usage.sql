SELECT
    member_kind,
    count(sale_id) AS fact_rows,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue,
    count(sale_id) / (SELECT nullif(count(*), 0) FROM fact_sales) AS row_share
FROM unnest(['date', 'customer', 'seller', 'product', 'store', 'supplier', 'supplier_by_name']) AS kinds (member_kind)
LEFT JOIN fact_sales ON CASE member_kind
    WHEN 'date' THEN date_key = 19700101
    WHEN 'customer' THEN customer_id = 0
    WHEN 'seller' THEN seller_id = 0
    WHEN 'product' THEN product_id = 0
    WHEN 'store' THEN store_key = '||'
    WHEN 'supplier' THEN supplier_email = 'unknown+'
    ELSE supplier_email LIKE 'unknown+_%'
END
GROUP BY member_kind

-- uses: sales
SELECT sale_id, date_key, customer_id, seller_id, product_id, store_key, supplier_email, sale_quantity, sale_total_price
FROM sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY place DESC) = 1

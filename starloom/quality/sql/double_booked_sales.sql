SELECT sale_id, min(sale_id) OVER copies AS first_sale_id, count(*) OVER copies AS group_size, sale_total_price
FROM fact_sales
WINDOW copies AS (
    PARTITION BY
        date_key, customer_id, seller_id, product_id, store_key, supplier_email, sale_quantity, sale_total_price
)
QUALIFY sale_id <> first_sale_id

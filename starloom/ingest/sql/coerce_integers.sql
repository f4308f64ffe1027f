-- uses: record_fields as raw, typed
SELECT
    file_name, row_num, customer_id, seller_id, product_id, customer_age, product_quantity, sale_quantity,
    product_reviews
FROM typed

-- The records of the selected CSV files, with their fields found by each file's own header.
-- uses: csv_lines
PIVOT (
    SELECT record.file_name, record.row_num, unnest(header.cells) AS name, unnest(record.cells) AS cell
    FROM csv_lines AS record
    JOIN csv_lines AS header ON header.file_name = record.file_name AND header.row_num = 0
    WHERE record.row_num > 0
)
ON name IN (
    'id', 'sale_date', 'sale_customer_id', 'sale_seller_id', 'sale_product_id', 'sale_quantity', 'sale_total_price',
    'customer_first_name', 'customer_last_name', 'customer_age', 'customer_email', 'customer_country',
    'customer_postal_code', 'customer_pet_type', 'customer_pet_name', 'customer_pet_breed',
    'seller_first_name', 'seller_last_name', 'seller_email', 'seller_country', 'seller_postal_code',
    'product_name', 'product_category', 'product_price', 'product_quantity', 'pet_category', 'product_weight',
    'product_color', 'product_size', 'product_brand', 'product_material', 'product_description', 'product_rating',
    'product_reviews', 'product_release_date', 'product_expiry_date',
    'store_name', 'store_location', 'store_city', 'store_state', 'store_country', 'store_phone', 'store_email',
    'supplier_email', 'supplier_name', 'supplier_contact', 'supplier_phone', 'supplier_address', 'supplier_city',
    'supplier_country'
)
USING any_value(cell)
GROUP BY file_name, row_num

-- uses: record_fields as raw, typed
SELECT file_name, row_num, product_price, product_weight, product_rating, sale_total_price, is_rejected FROM typed

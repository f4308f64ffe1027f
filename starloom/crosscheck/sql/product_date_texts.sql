SELECT DISTINCT unnest([product_release_date, product_expiry_date]) AS text FROM dim_product

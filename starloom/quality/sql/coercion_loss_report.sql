-- uses: record_fields as raw, numbers
SELECT
    field_name,
    raw_value,
    CASE
        WHEN readable IS NULL THEN 'unreadable'
        WHEN NOT isfinite(readable) THEN 'not_finite'
        WHEN field_name IN ('product_price', 'product_weight', 'product_rating', 'sale_total_price') THEN NULL
        WHEN field_name <> 'product_reviews' AND readable NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
        WHEN is_whole THEN CASE WHEN try_cast(trimmed AS BIGINT) IS NULL THEN 'out_of_range' END
        WHEN readable >= pow(2, 63) OR readable < -pow(2, 63) THEN 'out_of_range'
        WHEN readable <> trunc(readable) THEN 'fraction_cut'
    END AS loss,
    count(*) AS record_count
FROM (
    FROM sale_records UNPIVOT (raw_value FOR field_name IN (
        sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, customer_age, product_quantity,
        product_reviews, product_price, product_weight, product_rating, sale_total_price
    ))
)
JOIN numbers ON text = raw_value
WHERE loss IS NOT NULL
GROUP BY ALL

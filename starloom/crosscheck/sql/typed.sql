-- The feed `raw` with its keys derived and its numbers and date typed. Other text is still raw.
-- uses: numbers, sale_date_texts as date_texts, readable_dates
SELECT
    raw.* REPLACE (
        (SELECT as_int FROM numbers WHERE text = raw.sale_quantity) AS sale_quantity,
        (SELECT as_amount FROM numbers WHERE text = raw.sale_total_price) AS sale_total_price,
        (SELECT as_int FROM numbers WHERE text = raw.customer_age) AS customer_age,
        (SELECT as_double FROM numbers WHERE text = raw.product_price) AS product_price,
        (SELECT as_int FROM numbers WHERE text = raw.product_quantity) AS product_quantity,
        (SELECT as_double FROM numbers WHERE text = raw.product_weight) AS product_weight,
        (SELECT as_double FROM numbers WHERE text = raw.product_rating) AS product_rating,
        (SELECT as_long FROM numbers WHERE text = raw.product_reviews) AS product_reviews,
        left(coalesce(
            nullif(raw.supplier_email, ''),
            'unknown+' || regexp_replace(coalesce(supplier_name, ''), '[\s\v]+', '_', 'g')
        ), 512) AS supplier_email
    ),
    coalesce((SELECT as_long FROM numbers WHERE text = sale_id_text), 0) AS sale_id,
    coalesce((SELECT CAST(as_int AS BIGINT) FROM numbers WHERE text = sale_customer_id), 0) AS customer_id,
    coalesce((SELECT CAST(as_int AS BIGINT) FROM numbers WHERE text = sale_seller_id), 0) AS seller_id,
    coalesce((SELECT CAST(as_int AS BIGINT) FROM numbers WHERE text = sale_product_id), 0) AS product_id,
    left(concat(store_name, '|', store_phone, '|', store_email), 500) AS store_key,
    coalesce(readable_dates.as_date, DATE '1970-01-01') AS full_date,
    year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_key,
    readable_dates.is_clamped,
    coalesce((SELECT as_amount IS NULL FROM numbers WHERE text = raw.sale_total_price), false) AS is_rejected
FROM raw
LEFT JOIN readable_dates ON readable_dates.text = raw.sale_date

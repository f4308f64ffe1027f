-- The topic as a raw feed: every message once, with its place and its decoded fields.
-- The pattern cuts the leading object off the payload; it follows objects nested two deep.
WITH objects AS (
    SELECT
        *,
        regexp_extract(
            payload, '^\s*(\{(?:"(?:[^"\\]|\\.)*"|[^{}"]|\{(?:"(?:[^"\\]|\\.)*"|[^{}"])*\})*\})', 1
        ) AS leading_text,
        CASE WHEN json_valid(leading_text) THEN leading_text END AS object
    FROM (
        SELECT topic_partition, msg_offset, appended_at, payload, count(*) AS deliveries FROM sale_messages GROUP BY ALL
    )
),
decoded AS (
    SELECT
        * EXCLUDE (leading_text, object),
        object IS NOT NULL AS is_object,
        json_keys(object) AS json_names,
        unnest(json_transform(object, '{
            "id": "TEXT", "sale_date": "TEXT", "sale_customer_id": "TEXT", "sale_seller_id": "TEXT",
            "sale_product_id": "TEXT", "sale_quantity": "TEXT", "sale_total_price": "TEXT",
            "customer_first_name": "TEXT", "customer_last_name": "TEXT", "customer_age": "TEXT",
            "customer_email": "TEXT", "customer_country": "TEXT", "customer_postal_code": "TEXT",
            "customer_pet_type": "TEXT", "customer_pet_name": "TEXT", "customer_pet_breed": "TEXT",
            "seller_first_name": "TEXT", "seller_last_name": "TEXT", "seller_email": "TEXT",
            "seller_country": "TEXT", "seller_postal_code": "TEXT",
            "product_name": "TEXT", "product_category": "TEXT", "product_price": "TEXT", "product_quantity": "TEXT",
            "pet_category": "TEXT", "product_weight": "TEXT", "product_color": "TEXT", "product_size": "TEXT",
            "product_brand": "TEXT", "product_material": "TEXT", "product_description": "TEXT",
            "product_rating": "TEXT", "product_reviews": "TEXT", "product_release_date": "TEXT",
            "product_expiry_date": "TEXT",
            "store_name": "TEXT", "store_location": "TEXT", "store_city": "TEXT", "store_state": "TEXT",
            "store_country": "TEXT", "store_phone": "TEXT", "store_email": "TEXT",
            "supplier_email": "TEXT", "supplier_name": "TEXT", "supplier_contact": "TEXT", "supplier_phone": "TEXT",
            "supplier_address": "TEXT", "supplier_city": "TEXT", "supplier_country": "TEXT",
            "stream_file_index": "TEXT", "stream_sale_id": "TEXT"
        }'))
    FROM objects
)
SELECT
    *,
    {'appended_at': appended_at, 'topic_partition': topic_partition, 'msg_offset': msg_offset} AS place,
    coalesce(stream_sale_id, id) AS sale_id_text
FROM decoded

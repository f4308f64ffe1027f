-- Every numeric text of the feed `raw`, with what it is as a double, as either integer, and as an amount.
WITH texts AS (
    SELECT DISTINCT unnest([
        sale_id_text, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price,
        customer_age, product_price, product_quantity, product_weight, product_rating, product_reviews
    ]) AS text
    FROM raw
),
parsed AS (
    SELECT
        text,
        regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
        regexp_full_match(trimmed, '[+-]?\d+') AS is_whole,
        CASE WHEN regexp_full_match(trimmed, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)')
            THEN try_cast(rtrim(trimmed, 'dDfF') AS DOUBLE)
        END AS readable
    FROM texts
    WHERE text <> ''
)
SELECT
    *,
    coalesce(readable, 0) AS as_double,
    CASE
        WHEN is_whole THEN coalesce(try_cast(trimmed AS INTEGER), 0)
        WHEN isnan(as_double) THEN 0
        ELSE CAST(trunc(greatest(least(as_double, 2147483647), -2147483648)) AS INTEGER)
    END AS as_int,
    CASE
        WHEN is_whole THEN coalesce(try_cast(trimmed AS BIGINT), 0)
        WHEN isnan(as_double) THEN 0
        WHEN as_double >= pow(2, 63) THEN 9223372036854775807
        WHEN as_double <= -pow(2, 63) THEN CAST(-9223372036854775808 AS BIGINT)
        ELSE CAST(trunc(as_double) AS BIGINT)
    END AS as_long,
    try_cast(round(try_cast(CAST(as_double AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DECIMAL(14, 2)) AS as_amount
FROM parsed

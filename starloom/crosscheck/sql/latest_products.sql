-- uses: sales
SELECT
    product_id,
    nullif(COLUMNS('^product_(name|category)$'), ''),
    product_price,
    product_quantity,
    nullif(pet_category, '') AS pet_category,
    product_weight,
    nullif(COLUMNS('^product_(color|size|brand|material|description)$'), ''),
    product_rating,
    product_reviews,
    nullif(COLUMNS('^product_(release|expiry)_date$'), '')
FROM sales
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY place DESC) = 1

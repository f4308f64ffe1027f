-- uses: sales
SELECT
    customer_id,
    nullif(COLUMNS('^customer_(first_name|last_name)$'), '') AS "\1",
    customer_age AS age,
    nullif(COLUMNS('^customer_(email|country|postal_code|pet_type|pet_name|pet_breed)$'), '') AS "\1"
FROM sales
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place DESC) = 1

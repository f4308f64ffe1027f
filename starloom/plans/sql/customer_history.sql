-- uses: message_fields as raw, sales
WITH states AS (
    SELECT
        customer_id,
        place,
        struct_pack(
            first_name := nullif(customer_first_name, ''),
            last_name := nullif(customer_last_name, ''),
            age := customer_age,
            email := nullif(customer_email, ''),
            country := nullif(customer_country, ''),
            postal_code := nullif(customer_postal_code, ''),
            pet_type := nullif(customer_pet_type, ''),
            pet_name := nullif(customer_pet_name, ''),
            pet_breed := nullif(customer_pet_breed, '')
        ) AS state
    FROM sales
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY place)
)
SELECT
    customer_id,
    row_number() OVER versions AS version_num,
    state.*,
    place.appended_at AS valid_from,
    lead(place.appended_at) OVER versions AS valid_to
FROM states
WINDOW versions AS (PARTITION BY customer_id ORDER BY place)

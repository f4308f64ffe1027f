SELECT
    f.*,
    full_date,
    c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.age AS customer_age,
    c.email AS customer_email, c.country AS customer_country, c.postal_code AS customer_postal_code,
    c.pet_type AS customer_pet_type, c.pet_name AS customer_pet_name, c.pet_breed AS customer_pet_breed,
    s.first_name AS seller_first_name, s.last_name AS seller_last_name, s.email AS seller_email,
    s.country AS seller_country, s.postal_code AS seller_postal_code,
    dim_product.* EXCLUDE (product_id),
    dim_store.* EXCLUDE (store_key),
    dim_supplier.* EXCLUDE (supplier_email)
FROM fact_sales AS f
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_customer AS c USING (customer_id)
LEFT JOIN dim_seller AS s USING (seller_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_supplier USING (supplier_email)

-- The sales of the CSV files once loaded, with one attribute from each dimension.
-- uses: csv_records as sale_records, record_fields as raw
-- uses: latest_dates, latest_customers, latest_sellers, latest_products, latest_stores, latest_suppliers, latest_facts
SELECT
    sale_id, full_date, latest_customers.email AS customer_email, latest_sellers.email AS seller_email,
    product_name, store_city, supplier_name, sale_quantity, sale_total_price
FROM latest_facts
JOIN latest_dates USING (date_key)
JOIN latest_customers USING (customer_id)
JOIN latest_sellers USING (seller_id)
JOIN latest_products USING (product_id)
JOIN latest_stores USING (store_key)
JOIN latest_suppliers USING (supplier_email)

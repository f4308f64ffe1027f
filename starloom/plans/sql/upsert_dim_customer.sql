-- uses: message_fields as raw, latest_customers
SELECT * FROM dim_customer ANTI JOIN latest_customers USING (customer_id)
UNION ALL
SELECT * FROM latest_customers

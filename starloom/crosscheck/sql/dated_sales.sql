SELECT * FROM fact_sales JOIN dim_date USING (date_key) WHERE full_date <> DATE '1970-01-01'

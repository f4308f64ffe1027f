-- uses: fact_references, stored_rows
SELECT table_name, key_value
FROM stored_rows ANTI JOIN fact_references USING (table_name, key_value)
WHERE table_name <> 'fact_sales'

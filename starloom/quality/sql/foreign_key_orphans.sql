-- uses: fact_references, stored_rows
SELECT table_name, key_value, count(*) AS fact_rows, min(sale_id) AS first_sale_id
FROM fact_references ANTI JOIN stored_rows USING (table_name, key_value)
GROUP BY ALL

-- uses: record_fields as raw, latest_facts
SELECT * FROM fact_sales ANTI JOIN latest_facts USING (sale_id)
UNION ALL
SELECT * FROM latest_facts

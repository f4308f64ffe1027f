-- uses: message_fields as raw, latest_suppliers
SELECT * FROM dim_supplier ANTI JOIN latest_suppliers USING (supplier_email)
UNION ALL
SELECT * FROM latest_suppliers

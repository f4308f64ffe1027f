-- uses: record_fields as raw, typed
SELECT file_name, row_num, file_index, sale_id, store_key, supplier_email FROM typed

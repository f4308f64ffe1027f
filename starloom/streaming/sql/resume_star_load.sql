-- uses: message_fields as raw, merge_account
SELECT table_name, rows_before, rows_inserted, rows_changed, rows_after FROM merge_account

-- uses: record_fields as raw, merge_account
SELECT * EXCLUDE (rows_before) FROM merge_account

-- uses: message_fields as raw, merge_account
SELECT
    table_name,
    rows_before,
    rows_before AS rows_after_failure,
    0::BIGINT AS rows_changed_by_failure,
    rows_after AS rows_after_retry
FROM merge_account

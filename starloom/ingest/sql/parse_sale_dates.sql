-- uses: record_fields as raw, typed
SELECT
    file_name,
    row_num,
    full_date,
    date_key,
    CASE
        WHEN coalesce(sale_date, '') = '' THEN 'missing'
        WHEN is_clamped IS NULL THEN 'unreadable'
        WHEN is_clamped THEN 'clamped'
        ELSE 'valid'
    END AS outcome
FROM typed

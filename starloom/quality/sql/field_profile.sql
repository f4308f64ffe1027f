SELECT
    column_name AS field_name,
    count(field) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '' AND trimmed = '') AS blank_count,
    count(*) FILTER (trimmed <> '' AND trimmed <> text) AS padded_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INTEGER AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (file_name, row_num) FROM sale_records)
LEFT JOIN (
    SELECT field, text, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
    FROM sale_records UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (file_name, row_num))))
) ON field = column_name
GROUP BY column_name

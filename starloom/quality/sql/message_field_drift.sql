-- uses: message_fields
WITH expected AS (
    SELECT list(column_name) || ['stream_file_index', 'stream_sale_id'] AS names
    FROM (DESCRIBE sale_records)
    WHERE column_name NOT IN ('file_name', 'row_num')
),
drifts AS (
    SELECT deliveries, appended_at, unnest([n FOR n IN names IF n NOT IN json_names]) AS field_name, 'absent' AS drift
    FROM message_fields, expected
    WHERE is_object
    UNION ALL
    SELECT deliveries, appended_at, unnest([n FOR n IN list_distinct(json_names) IF n NOT IN names]), 'unknown'
    FROM message_fields, expected
    WHERE is_object
)
SELECT
    field_name,
    drift,
    sum(deliveries)::BIGINT AS deliveries,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM drifts
GROUP BY ALL

-- uses: message_fields as raw, typed
SELECT
    topic_partition,
    date_trunc('hour', appended_at) AS window_start,
    count(*) AS message_count,
    count(*) FILTER (is_rejected OR NOT is_object) AS bad_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM typed
GROUP BY ALL

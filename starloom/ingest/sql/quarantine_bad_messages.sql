-- uses: message_fields as raw, typed
SELECT
    topic_partition,
    msg_offset,
    appended_at,
    CASE
        WHEN payload IS NULL THEN 'null_payload' WHEN NOT is_object THEN 'not_an_object' ELSE 'bad_total'
    END AS reason,
    payload,
    deliveries
FROM typed
WHERE is_rejected OR NOT is_object

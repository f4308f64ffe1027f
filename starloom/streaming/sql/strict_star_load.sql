-- uses: message_fields as raw, typed
WITH progress AS (
    SELECT
        *,
        is_rejected OR NOT is_object AS is_bad,
        count(*) FILTER (is_bad) OVER (ORDER BY place) AS bad_so_far
    FROM typed
)
SELECT
    topic_partition,
    count(*) FILTER (bad_so_far = 0) AS loaded_messages,
    count(*) FILTER (bad_so_far > 0) AS pending_messages,
    max(msg_offset) FILTER (bad_so_far = 0) AS last_loaded_offset,
    max(msg_offset) FILTER (bad_so_far = 1 AND is_bad) AS bad_offset,
    count(*) FILTER (bad_so_far = 0 AND recency = 1) AS fact_rows
FROM (SELECT *, row_number() OVER (PARTITION BY bad_so_far, sale_id ORDER BY place DESC) AS recency FROM progress)
GROUP BY topic_partition

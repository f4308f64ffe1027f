SELECT
    topic_partition,
    sum(deliveries)::BIGINT AS deliveries,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS largest_gap
FROM (
    SELECT
        topic_partition,
        msg_offset,
        count(*) AS deliveries,
        msg_offset - lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1 AS gap
    FROM sale_messages
    GROUP BY topic_partition, msg_offset
)
GROUP BY topic_partition

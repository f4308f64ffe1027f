WITH marked AS (
    SELECT
        *,
        appended_at - lag(appended_at) OVER (PARTITION BY topic_partition ORDER BY appended_at) AS silence
    FROM (SELECT DISTINCT topic_partition, msg_offset, appended_at FROM sale_messages)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (silence > INTERVAL 5 MINUTES) OVER (PARTITION BY topic_partition ORDER BY appended_at) AS run
    FROM marked
)
SELECT
    topic_partition,
    min(appended_at) AS session_start,
    max(appended_at) AS session_end,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM numbered
GROUP BY topic_partition, run

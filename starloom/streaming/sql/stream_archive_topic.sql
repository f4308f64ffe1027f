SELECT DISTINCT topic_partition, msg_offset, appended_at, appended_at::DATE AS appended_date, payload
FROM sale_messages

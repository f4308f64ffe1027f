-- uses: member_fields
SELECT table_name, member_id, field_name, raw_value AS lost_value, place.file_name, place.row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, member_id, field_name ORDER BY place DESC) AS recency
    FROM member_fields
    WHERE NOT is_rejected
)
WHERE raw_value <> ''
QUALIFY recency > 1 AND recency = min(recency) OVER (PARTITION BY table_name, member_id, field_name)

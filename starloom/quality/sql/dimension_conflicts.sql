-- uses: member_fields
SELECT
    table_name,
    member_id,
    sum(records)::BIGINT AS record_count,
    count(*) AS version_count,
    max(records) AS top_version_records
FROM (
    SELECT table_name, member_id, count(*) AS records
    FROM (
        SELECT table_name, member_id, list(raw_value ORDER BY field_name) AS version
        FROM member_fields
        GROUP BY table_name, member_id, place
    )
    GROUP BY table_name, member_id, version
)
GROUP BY table_name, member_id
HAVING count(*) > 1

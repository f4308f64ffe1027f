-- Landed records as a raw feed: with their place in it, and the sale id that the publisher derives.
SELECT
    *,
    {'file_name': file_name, 'row_num': row_num} AS place,
    true AS is_object,
    coalesce(try_cast(regexp_extract(file_name, '\((\d+)\)', 1) AS BIGINT), 0) AS file_index,
    CAST(file_index * 1000000 + coalesce(
        try_cast(replace(regexp_extract(id, '^[\s\v\pZ]*([+-]?\d+(_\d+)*)[\s\v\pZ]*$', 1), '_', '') AS BIGINT), 0
    ) AS VARCHAR) AS sale_id_text
FROM sale_records

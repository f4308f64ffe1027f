WITH files AS (
    SELECT
        file_name,
        coalesce(try_cast(regexp_extract(file_name, '\((\d+)\)', 1) AS BIGINT), 0) AS file_index,
        count(*) AS record_count,
        list((row_num, [coalesce(field, '') FOR field IN fields]) ORDER BY row_num) AS content
    FROM (SELECT file_name, row_num, [*COLUMNS(* EXCLUDE (file_name, row_num))] AS fields FROM sale_records)
    GROUP BY file_name
)
SELECT
    file_name,
    first(file_name) OVER copies AS first_file_name,
    record_count,
    file_index != first(file_index) OVER copies AS books_twice
FROM files
WINDOW copies AS (PARTITION BY content ORDER BY file_name)
QUALIFY file_name != first_file_name

-- uses: csv_lines
WITH selected AS (
    SELECT file_name, coalesce(header.cells, []) AS names
    FROM csv_files
    LEFT JOIN (SELECT * FROM csv_lines WHERE row_num = 0) AS header USING (file_name)
    WHERE starts_with(file_name, 'MOCK_DATA') AND ends_with(file_name, '.csv') AND contains(file_name, '(')
),
inspected AS (
    SELECT
        file_name,
        row_number() OVER (ORDER BY file_name) AS publish_order,
        coalesce(try_cast(regexp_extract(file_name, '\((\d+)\)', 1) AS BIGINT), 0) AS file_index,
        count(cells) AS record_count,
        count(*) FILTER (len(cells) < len(names)) AS short_records,
        count(*) FILTER (len(cells) > len(names)) AS long_records,
        (
            SELECT CAST(count(*) AS INTEGER)
            FROM (DESCRIBE SELECT * EXCLUDE (file_name, row_num) FROM sale_records)
            WHERE NOT list_contains(names, column_name)
        ) AS missing_fields
    FROM selected
    LEFT JOIN (SELECT * FROM csv_lines WHERE row_num > 0) USING (file_name)
    GROUP BY file_name, names
)
SELECT file_name, publish_order IS NOT NULL AS is_selected, inspected.* EXCLUDE (file_name)
FROM csv_files LEFT JOIN inspected USING (file_name)

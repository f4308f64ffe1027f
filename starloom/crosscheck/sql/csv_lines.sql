-- The lines of the selected CSV files as lists of values. A file's header is its line 0.
WITH lines AS (
    SELECT
        file_name,
        regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM csv_files
    WHERE starts_with(file_name, 'MOCK_DATA') AND ends_with(file_name, '.csv') AND contains(file_name, '(')
)
SELECT
    file_name,
    row_num,
    list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
FROM (SELECT file_name, generate_subscripts(texts, 1) - 1 AS row_num, unnest(texts) AS line FROM lines)

-- Those of `date_texts` that are month/day/year, with their date.
WITH parts AS MATERIALIZED (
    SELECT text, try_cast(part.m AS INTEGER) AS m, try_cast(part.d AS INTEGER) AS d, try_cast(part.y AS INTEGER) AS y
    FROM (
        SELECT
            text,
            regexp_extract(text, '^[\x00-\x20]*(\d{1,19})/(\d{1,19})/(\d{4})[\x00-\x20]*$', ['m', 'd', 'y']) AS part
        FROM date_texts
    )
    WHERE m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
)
SELECT
    text,
    make_date(y, m, least(d, day(last_day(make_date(y, m, 1))))) AS as_date,
    day(as_date) <> d AS is_clamped
FROM parts

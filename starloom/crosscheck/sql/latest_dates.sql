-- uses: sales
SELECT DISTINCT
    date_key,
    full_date,
    CAST(year(full_date) AS SMALLINT) AS year_num,
    CAST(month(full_date) AS SMALLINT) AS month_num,
    CAST(day(full_date) AS SMALLINT) AS day_num
FROM sales

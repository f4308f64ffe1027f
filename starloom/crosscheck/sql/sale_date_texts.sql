SELECT DISTINCT sale_date AS text FROM raw

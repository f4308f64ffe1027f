-- uses: sales
SELECT seller_id, nullif(COLUMNS('^seller_(first_name|last_name|email|country|postal_code)$'), '') AS "\1"
FROM sales
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY place DESC) = 1

-- uses: sales
SELECT store_key, nullif(COLUMNS('^store_(name|location|city|state|country|phone|email)$'), '')
FROM sales
QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY place DESC) = 1

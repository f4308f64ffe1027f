-- uses: sales
SELECT supplier_email, nullif(COLUMNS('^supplier_(name|contact|phone|address|city|country)$'), '')
FROM sales
QUALIFY row_number() OVER (PARTITION BY supplier_email ORDER BY place DESC) = 1

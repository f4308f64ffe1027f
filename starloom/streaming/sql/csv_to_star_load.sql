-- uses: csv_sales_overview
SELECT * FROM csv_sales_overview

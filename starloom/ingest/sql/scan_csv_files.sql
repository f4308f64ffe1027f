-- uses: csv_records
SELECT * FROM csv_records

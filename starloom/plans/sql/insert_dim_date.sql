-- uses: message_fields as raw, latest_dates
SELECT * FROM dim_date
UNION ALL
SELECT * FROM latest_dates ANTI JOIN dim_date USING (date_key)

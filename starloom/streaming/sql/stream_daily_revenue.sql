-- uses: message_fields as raw, latest_facts, latest_dates
SELECT full_date, count(*) AS sale_count, coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS revenue
FROM latest_facts JOIN latest_dates USING (date_key)
GROUP BY full_date

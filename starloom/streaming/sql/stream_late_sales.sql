-- uses: message_fields as raw, sales
SELECT
    appended_date,
    count(*) AS message_count,
    count(*) FILTER (delay IS NULL) AS undated_count,
    count(*) FILTER (delay < 0) AS future_count,
    count(*) FILTER (delay > 7) AS late_count,
    max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT appended_at::DATE AS appended_date, appended_date - nullif(full_date, DATE '1970-01-01') AS delay FROM sales
)
GROUP BY appended_date

-- uses: message_fields as raw, latest_stores
SELECT * FROM dim_store ANTI JOIN latest_stores USING (store_key)
UNION ALL
SELECT * FROM latest_stores

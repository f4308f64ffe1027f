-- uses: message_fields as raw, latest_sellers
SELECT * FROM dim_seller ANTI JOIN latest_sellers USING (seller_id)
UNION ALL
SELECT * FROM latest_sellers

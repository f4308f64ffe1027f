-- uses: record_fields as raw, latest_facts
WITH sightings AS (
    SELECT 'store' AS kind, store_key AS key, false AS is_new FROM dim_store
    UNION ALL SELECT 'supplier', supplier_email, false FROM dim_supplier
    UNION ALL SELECT unnest(['store', 'supplier']), unnest([store_key, supplier_email]), false FROM fact_sales
    UNION ALL SELECT unnest(['store', 'supplier']), unnest([store_key, supplier_email]), true FROM sales
), ids AS (
    SELECT kind, key, row_number() OVER (PARTITION BY kind ORDER BY bool_and(is_new), key) AS id
    FROM sightings
    WHERE key != CASE kind WHEN 'store' THEN '||' ELSE 'unknown+' END
    GROUP BY kind, key
), merged AS (
    SELECT * FROM fact_sales ANTI JOIN latest_facts USING (sale_id) UNION ALL SELECT * FROM latest_facts
)
SELECT
    sale_id, date_key, customer_id, seller_id, product_id,
    coalesce((SELECT id FROM ids WHERE kind = 'store' AND key = store_key), 0) AS store_id,
    coalesce((SELECT id FROM ids WHERE kind = 'supplier' AND key = supplier_email), 0) AS supplier_id,
    sale_quantity, sale_total_price
FROM merged

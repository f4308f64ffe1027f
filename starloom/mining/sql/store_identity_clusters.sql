WITH RECURSIVE links AS (
    SELECT
        store_key,
        field,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM dim_store UNPIVOT (text FOR field IN (store_phone, store_email))
    WHERE token <> ''
),
reachable (store_key, other) AS (
    SELECT store_key, store_key FROM dim_store
    UNION
    SELECT reachable.store_key, there.store_key
    FROM reachable JOIN links AS here ON here.store_key = other JOIN links AS there USING (field, token)
)
SELECT
    reachable.store_key,
    min(other) AS cluster_key,
    count(DISTINCT other) AS cluster_size,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS cluster_revenue
FROM reachable LEFT JOIN fact_sales ON fact_sales.store_key = other
GROUP BY reachable.store_key

-- uses: record_fields as raw, typed
WITH RECURSIVE links AS (
    SELECT DISTINCT
        customer_id,
        nullif(
            translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
        ) AS email
    FROM typed
    WHERE customer_id <> 0
),
reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT reachable.customer_id, there.customer_id
    FROM reachable JOIN links AS here ON here.customer_id = other JOIN links AS there USING (email)
)
SELECT
    reachable.customer_id,
    min(other) AS cluster_id,
    count(DISTINCT other) AS cluster_size,
    count(DISTINCT email) AS email_count
FROM reachable JOIN links ON links.customer_id = other
GROUP BY reachable.customer_id

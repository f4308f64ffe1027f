SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date_key, store_key) AS basket, product_id
FROM fact_sales
WHERE customer_id <> 0 AND product_id <> 0 AND date_key <> 19700101 AND store_key <> '||'

-- uses: baskets
WITH RECURSIVE edges AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM baskets AS a JOIN baskets AS b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
ranks (iteration, product_id, neighbour_count, products, score) AS (
    SELECT 0, product_id, count(*), count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), products, 0.15 / products + 0.85 * sum(score * share)
    FROM ranks JOIN edges USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, products
)
SELECT product_id, neighbour_count, score FROM ranks WHERE iteration = 20

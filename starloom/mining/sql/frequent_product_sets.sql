-- uses: baskets
WITH RECURSIVE members AS (
    SELECT
        *,
        (SELECT max(basket) FROM baskets) AS all_baskets,
        count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM baskets
),
occurrences (basket, products, basket_count, expected) AS (
    SELECT basket, [product_id], own_baskets, own_baskets::DOUBLE FROM members
    UNION ALL
    SELECT
        basket,
        list_append(products, product_id),
        count(*) OVER (PARTITION BY products, product_id) AS support,
        expected * own_baskets / all_baskets
    FROM occurrences JOIN members USING (basket)
    WHERE product_id > products[-1]
    QUALIFY support >= 3 AND support * 100000 >= all_baskets
)
SELECT DISTINCT
    array_to_string(products, ',') AS product_ids,
    len(products)::INTEGER AS set_size,
    basket_count,
    basket_count / expected AS lift
FROM occurrences
WHERE len(products) > 1

-- uses: dated_sales
WITH matched AS (
    SELECT
        returned.sale_id,
        returned.customer_id,
        returned.product_id,
        returned.full_date,
        -returned.sale_total_price AS refund,
        bought.sale_id AS purchase_sale_id,
        bought.sale_total_price AS purchase_total,
        (returned.full_date - bought.full_date)::INTEGER AS days_kept
    FROM dated_sales returned
    LEFT JOIN dated_sales bought
        ON bought.customer_id = returned.customer_id
        AND bought.product_id = returned.product_id
        AND bought.sale_total_price > 0
        AND (bought.full_date, bought.sale_id) < (returned.full_date, returned.sale_id)
    WHERE returned.sale_total_price < 0 AND returned.customer_id != 0 AND returned.product_id != 0
    QUALIFY row_number() OVER (PARTITION BY returned.sale_id ORDER BY bought.full_date DESC, bought.sale_id DESC) = 1
)
SELECT *, sum(refund) OVER (PARTITION BY purchase_sale_id ORDER BY full_date, sale_id) > purchase_total AS is_overdrawn
FROM matched

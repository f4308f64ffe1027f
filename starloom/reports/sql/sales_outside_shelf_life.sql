-- uses: dated_sales, product_date_texts as date_texts, readable_dates
SELECT
    sale_id,
    product_id,
    full_date,
    CASE WHEN full_date < released.as_date THEN 'before_release' ELSE 'after_expiry' END AS finding,
    CASE WHEN full_date < released.as_date THEN released.as_date ELSE expires.as_date END AS limit_date,
    abs(full_date - limit_date)::INTEGER AS days_outside
FROM dated_sales
JOIN dim_product USING (product_id)
LEFT JOIN readable_dates AS released ON released.text = product_release_date
LEFT JOIN readable_dates AS expires ON expires.text = product_expiry_date
WHERE product_id <> 0 AND (full_date < released.as_date OR full_date > expires.as_date)

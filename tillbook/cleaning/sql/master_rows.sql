-- The master rows that name a product, NaN being null.
SELECT product_id, product_name, category, if(isnan(price), NULL, price) AS price, row_no, loaded_at
FROM product_details
WHERE product_id IS NOT NULL

SELECT latest.* EXCLUDE (row_no),
       CASE
           WHEN earlier.product_id IS NULL THEN 'inserted'
           WHEN (earlier.product_name, earlier.category, earlier.price)
               IS DISTINCT FROM (latest.product_name, latest.category, latest.price) THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM product_lookup latest
LEFT JOIN earlier_product_lookup earlier ON earlier.product_id = latest.product_id AND cutoff = DATE '2024-01-01'

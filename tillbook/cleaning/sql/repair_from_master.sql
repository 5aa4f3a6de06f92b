SELECT sold.source, sold.row_no, sold.product_id,
       coalesce(listed.product_name, names.title) AS product_name,
       CASE WHEN labels.category = 'Unknown' AND listed.product_id IS NOT NULL THEN listed.category
            ELSE labels.category END AS category,
       coalesce(sold.price, listed.price) AS price,
       sold.price IS NULL AND listed.price IS NOT NULL AS price_imputed
FROM feed_rows sold
JOIN standardize_labels labels USING (source, row_no)
LEFT JOIN title_cases names ON names.text = sold.product_name
LEFT JOIN product_lookup listed ON listed.product_id = sold.product_id

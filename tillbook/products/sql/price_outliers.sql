SELECT source, row_no, product_id, price, median_price, revenue,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price * 3 < median_price THEN 'too_low'
            WHEN price > median_price * 3 THEN 'too_high' END AS flag
FROM retail_cleaned
JOIN (
    SELECT product_id, median(price) AS median_price
    FROM retail_cleaned
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
) USING (product_id)
WHERE flag IS NOT NULL

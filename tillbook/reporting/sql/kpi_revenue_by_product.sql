SELECT product_id, product_name, category, fsum(revenue) AS total_revenue
FROM retail_cleaned
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
ORDER BY round(total_revenue::DECIMAL(38, 8), 6) DESC, product_id, product_name, category

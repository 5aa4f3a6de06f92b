SELECT city, category,
       (row_number() OVER (
           PARTITION BY city, category ORDER BY round(fsum(revenue)::DECIMAL(38, 8), 6) DESC, product_id
       ))::INTEGER AS revenue_rank,
       product_id, fsum(revenue) AS total_revenue
FROM retail_cleaned
WHERE city IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
GROUP BY city, category, product_id
QUALIFY revenue_rank <= 3

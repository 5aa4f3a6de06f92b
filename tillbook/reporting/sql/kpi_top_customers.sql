SELECT customer_id, customer_name, fsum(revenue) AS total_revenue
FROM retail_cleaned
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY ALL
ORDER BY round(total_revenue::DECIMAL(38, 8), 6) DESC, customer_id, customer_name
LIMIT 20

SELECT category, fsum(revenue) AS total_revenue
FROM retail_cleaned
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY round(total_revenue::DECIMAL(38, 8), 6) DESC, category

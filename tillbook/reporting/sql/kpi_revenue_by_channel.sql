SELECT purchase_location, fsum(revenue) AS total_revenue
FROM retail_cleaned
WHERE purchase_location IS NOT NULL
GROUP BY ALL
ORDER BY purchase_location

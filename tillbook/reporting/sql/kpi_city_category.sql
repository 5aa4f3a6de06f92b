SELECT city, category, count(transaction_id) AS transactions, fsum(revenue) AS revenue
FROM retail_cleaned
WHERE city IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
ORDER BY city, category

SELECT transaction_date::DATE AS sale_day, category, count(*) AS transactions, fsum(revenue) AS revenue
FROM retail_cleaned
WHERE category IS NOT NULL
GROUP BY ALL

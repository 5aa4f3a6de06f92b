SELECT year, quarter, count(transaction_id) AS transactions, fsum(revenue) AS revenue,
       count(DISTINCT customer_id) AS unique_customers, favg(discount) AS avg_discount
FROM retail_cleaned
GROUP BY ALL
ORDER BY year, quarter

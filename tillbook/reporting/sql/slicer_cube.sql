SELECT grouping(month_start, city, category, payment_method)::INTEGER AS rolled_up,
       month_start, city, category, payment_method,
       fsum(revenue) AS total_revenue, count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM retail_cleaned)
GROUP BY CUBE (month_start, city, category, payment_method)
HAVING count(*) > 0

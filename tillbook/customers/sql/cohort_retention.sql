WITH sales AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM retail_cleaned
    WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, fsum(revenue) AS revenue
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

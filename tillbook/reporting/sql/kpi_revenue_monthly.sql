SELECT year, month, month_name, fsum(revenue) AS total_revenue FROM retail_cleaned GROUP BY ALL ORDER BY year, month

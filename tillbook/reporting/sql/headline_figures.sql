-- The five figures of the KPI cards before rounding.
SELECT coalesce(fsum(revenue), 0) AS total_revenue,
       count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       favg(revenue) AS avg_order_value,
       favg(discount) * 100 AS avg_discount_pct
FROM retail_cleaned

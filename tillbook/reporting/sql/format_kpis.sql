SELECT format('₹{:,.2f}', total_revenue) AS total_revenue,
       format('{:,}', total_transactions) AS total_transactions,
       format('{:,}', unique_customers) AS unique_customers,
       format('₹{:,.2f}', avg_order_value) AS avg_order_value,
       format('{:.1f}%', avg_discount_pct) AS avg_discount_pct
FROM headline_figures

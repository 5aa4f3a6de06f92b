SELECT * REPLACE (
           round_even(total_revenue * 100, 0) / 100 AS total_revenue,
           round_even(avg_order_value * 100, 0) / 100 AS avg_order_value,
           round_even(avg_discount_pct * 100, 0) / 100 AS avg_discount_pct
       )
FROM headline_figures

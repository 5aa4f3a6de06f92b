SELECT source, row_no, transaction_id, transaction_date::DATE AS sale_day,
       count(*) OVER same_sale AS copies,
       sum(revenue) OVER (same_sale ORDER BY source, row_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS excess_revenue,
       max(source) OVER same_sale <> source AS cross_system
FROM retail_cleaned
WHERE transaction_id IS NOT NULL
WINDOW same_sale AS (PARTITION BY transaction_id, customer_id, product_id, quantity, transaction_date::DATE)
QUALIFY copies > 1 AND row_number() OVER (same_sale ORDER BY source, row_no) = 1

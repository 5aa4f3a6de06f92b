-- Every feed row with a number for its sale and its place among the reports of that sale.
SELECT *,
       dense_rank() OVER (ORDER BY transaction_id, customer_id, product_id, quantity, transaction_date) AS sale,
       row_number() OVER (
           PARTITION BY transaction_id, customer_id, product_id, quantity, transaction_date
           ORDER BY payment_status DESC NULLS LAST, source, row_no
       ) AS place,
       coalesce(lower(payment_status) = 'successful', false) AS successful
FROM feed_rows

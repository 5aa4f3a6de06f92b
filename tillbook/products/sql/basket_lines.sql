-- The distinct products of each transaction.
SELECT DISTINCT transaction_id, product_id
FROM retail_cleaned
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL

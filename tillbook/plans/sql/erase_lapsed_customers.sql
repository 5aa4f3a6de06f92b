WITH judged AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN transaction_date
                ELSE max(transaction_date) OVER (PARTITION BY customer_id)
           END < TIMESTAMP '2024-01-01' AS erased
    FROM retail_cleaned
)
SELECT * REPLACE (
    if(erased, NULL, customer_id) AS customer_id,
    if(erased, NULL, customer_name) AS customer_name,
    if(erased, '***', email) AS email,
    if(erased, 'XXXXXXXXXX', phone) AS phone
)
FROM judged

WITH measures AS (
    SELECT customer_id, (DATE '2025-07-01' - max(transaction_date)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, fsum(revenue) AS monetary
    FROM retail_cleaned
    WHERE customer_id IS NOT NULL AND transaction_date < DATE '2025-07-01'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(monetary::DECIMAL(38, 8), 6)) - 1) // count(*) OVER ())::INTEGER
           AS monetary_score
FROM measures

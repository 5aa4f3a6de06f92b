WITH totals AS (
    SELECT product_id, fsum(revenue) AS total_revenue, round(total_revenue::DECIMAL(38, 8), 6) AS compared
    FROM retail_cleaned
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, total_revenue, row_number() OVER best_first AS revenue_rank,
           sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS cumulative_share
    FROM totals
    WHERE compared > 0
    WINDOW best_first AS (ORDER BY compared DESC, product_id)
)
SELECT *,
       CASE WHEN lag(cumulative_share, 1, 0) OVER by_rank < 0.8 THEN 'A'
            WHEN lag(cumulative_share, 1, 0) OVER by_rank < 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
WINDOW by_rank AS (ORDER BY revenue_rank)

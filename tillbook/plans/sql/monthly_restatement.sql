WITH earlier_sales AS (
    SELECT * FROM sale_reports WHERE loaded_at < DATE '2025-01-01' QUALIFY place = min(place) OVER (PARTITION BY sale)
),
published AS (
    SELECT year, month, count(*) AS n,
           fsum(coalesce(sold.price, listed.price) * sold.quantity * (1 - assessed.discount)) AS old_revenue
    FROM earlier_sales sold
    JOIN assessed_reports assessed USING (source, row_no)
    LEFT JOIN earlier_product_lookup listed ON listed.product_id = sold.product_id AND cutoff = DATE '2025-01-01'
    WHERE successful AND year IS NOT NULL AND coalesce(sold.price, listed.price) IS NOT NULL AND sold.quantity > 0
    GROUP BY ALL
),
refreshed AS (SELECT year, month, count(*) AS n, fsum(revenue) AS new_revenue FROM retail_cleaned GROUP BY ALL)
SELECT year, month, old_revenue, new_revenue,
       coalesce(published.n, 0) AS old_rows, coalesce(refreshed.n, 0) AS new_rows,
       CASE
           WHEN old_rows = 0 THEN 'new'
           WHEN new_rows = 0 THEN 'removed'
           WHEN old_rows <> new_rows OR abs(new_revenue - old_revenue) > 0.001 THEN 'restated'
           ELSE 'unchanged'
       END AS status
FROM published
FULL JOIN refreshed USING (year, month)

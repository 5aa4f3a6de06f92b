WITH lags AS (
    SELECT source, date_trunc('month', loaded_at)::DATE AS load_month,
           (loaded_at::DATE - dated.transaction_date::DATE)::INTEGER AS days
    FROM feed_rows
    JOIN normalize_dates dated USING (source, row_no)
),
shares AS (SELECT *, cume_dist() OVER (PARTITION BY source, load_month, days >= 0 ORDER BY days) AS share FROM lags)
SELECT source, load_month, count(*) AS row_count,
       count(*) FILTER (days IS NULL) AS undated_rows,
       count(*) FILTER (days < 0) AS future_rows,
       count(*) FILTER (days > 7) AS late_rows,
       min(days) FILTER (days >= 0 AND share >= 0.5) AS median_lag,
       min(days) FILTER (days >= 0 AND share >= 0.99) AS p99_lag
FROM shares
GROUP BY ALL

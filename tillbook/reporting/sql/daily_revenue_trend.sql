WITH calendar AS (
    SELECT DISTINCT category,
           unnest(generate_series(date_trunc('month', sale_day), last_day(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM daily_revenue
)
SELECT calendar.category, calendar.sale_day,
       coalesce(max(transactions) FILTER (sold.sale_day = calendar.sale_day), 0) AS transactions,
       coalesce(fsum(sold.revenue) FILTER (sold.sale_day = calendar.sale_day), 0) AS revenue,
       coalesce(fsum(sold.revenue) FILTER (sold.sale_day > calendar.sale_day - 7), 0) / 7 AS avg_7_days,
       coalesce(fsum(sold.revenue) FILTER (year(sold.sale_day) = year(calendar.sale_day)), 0) AS year_to_date
FROM calendar
LEFT JOIN daily_revenue sold ON sold.category = calendar.category AND sold.sale_day <= calendar.sale_day
GROUP BY calendar.category, calendar.sale_day

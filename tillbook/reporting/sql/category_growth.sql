WITH months AS (
    SELECT category, year, month, fsum(revenue) AS total_revenue
    FROM retail_cleaned
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, prev.total_revenue AS prev_revenue,
       CASE WHEN round(prev_revenue, 6) <> 0 THEN (this.total_revenue - prev_revenue) / prev_revenue * 100 END
           AS growth_pct
FROM months this
LEFT JOIN months prev ON prev.category = this.category AND prev.year * 12 + prev.month + 1 = this.year * 12 + this.month

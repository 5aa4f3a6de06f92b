WITH shown_in AS (
    SELECT revenue,
           category IS NOT NULL AS kpi_revenue_by_category,
           city IS NOT NULL AS kpi_revenue_by_city,
           product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AS kpi_revenue_by_product,
           true AS kpi_revenue_monthly,
           payment_method IS NOT NULL AS kpi_revenue_by_payment,
           purchase_location IS NOT NULL AS kpi_revenue_by_channel,
           city IS NOT NULL AND category IS NOT NULL AS kpi_city_category,
           true AS kpi_quarterly,
           total_revenue IS NOT NULL AS kpi_top_customers
    FROM retail_cleaned
    LEFT JOIN kpi_top_customers USING (customer_id, customer_name)
)
SELECT output_name,
       coalesce(fsum(revenue) FILTER (shown), 0) AS reported_revenue,
       count(*) FILTER (NOT shown) AS omitted_rows,
       coalesce(fsum(revenue) FILTER (NOT shown), 0) AS omitted_revenue
FROM output_headers
LEFT JOIN (FROM shown_in UNPIVOT (shown FOR output_name IN (COLUMNS(* EXCLUDE (revenue))))) USING (output_name)
WHERE output_name NOT IN ('retail_cleaned', 'kpi_summary')
GROUP BY output_name

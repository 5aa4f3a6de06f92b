WITH records(output_name, by_revenue, numbers, texts, revenue) AS (
    SELECT 'kpi_summary', false, []::BIGINT[], []::VARCHAR[], total_revenue FROM kpi_summary
    UNION ALL SELECT 'kpi_revenue_by_category', true, [], [category], total_revenue FROM kpi_revenue_by_category
    UNION ALL SELECT 'kpi_revenue_by_city', true, [], [city], total_revenue FROM kpi_revenue_by_city
    UNION ALL SELECT 'kpi_revenue_by_product', true, [product_id], [product_name, category], total_revenue
              FROM kpi_revenue_by_product
    UNION ALL SELECT 'kpi_revenue_monthly', false, [year, month], [], total_revenue FROM kpi_revenue_monthly
    UNION ALL SELECT 'kpi_revenue_by_payment', true, [], [payment_method], total_revenue FROM kpi_revenue_by_payment
    UNION ALL SELECT 'kpi_revenue_by_channel', false, [], [purchase_location], total_revenue FROM kpi_revenue_by_channel
    UNION ALL SELECT 'kpi_city_category', false, [], [city, category], revenue FROM kpi_city_category
    UNION ALL SELECT 'kpi_quarterly', false, [year, quarter], [], revenue FROM kpi_quarterly
    UNION ALL SELECT 'kpi_top_customers', true, [customer_id], [customer_name], total_revenue FROM kpi_top_customers
)
SELECT output_name,
       row_number() OVER (
           PARTITION BY output_name ORDER BY if(by_revenue, round(revenue::DECIMAL(38, 8), 6), 0) DESC, numbers, texts
       ) AS record_no,
       array_to_string(list_concat(numbers::VARCHAR[], texts), '|') AS label,
       revenue
FROM records

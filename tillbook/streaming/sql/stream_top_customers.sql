SELECT (row_number() OVER (
           ORDER BY round(total_revenue::DECIMAL(38, 8), 6) DESC, customer_id, customer_name
       ))::INTEGER AS revenue_rank, *
FROM kpi_top_customers

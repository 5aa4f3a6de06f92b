SELECT (row_number() OVER (
           ORDER BY round(total_revenue::DECIMAL(38, 8), 6) DESC, product_id, product_name, category
       ))::INTEGER AS revenue_rank, *
FROM kpi_revenue_by_product
QUALIFY revenue_rank <= 10

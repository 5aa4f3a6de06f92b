-- The eleven outputs of a batch run and their header lines.
SELECT *
FROM (
    VALUES
        ('retail_cleaned', 'transaction_id,customer_id,customer_name,product_id,price,product_name,category,'
            || 'purchase_location,city,transaction_date,quantity,payment_method,discount,email,phone,payment_status,'
            || 'revenue,year,month,month_name,quarter'),
        ('kpi_summary', 'total_revenue,total_transactions,unique_customers,avg_order_value,avg_discount_pct'),
        ('kpi_revenue_by_category', 'category,total_revenue'),
        ('kpi_revenue_by_city', 'city,total_revenue'),
        ('kpi_revenue_by_product', 'product_id,product_name,category,total_revenue'),
        ('kpi_revenue_monthly', 'year,month,month_name,total_revenue'),
        ('kpi_revenue_by_payment', 'payment_method,total_revenue'),
        ('kpi_revenue_by_channel', 'purchase_location,total_revenue'),
        ('kpi_city_category', 'city,category,transactions,revenue'),
        ('kpi_quarterly', 'year,quarter,transactions,revenue,unique_customers,avg_discount'),
        ('kpi_top_customers', 'customer_id,customer_name,total_revenue')
) outputs(output_name, header)

SELECT source, row_no, customer_id, customer_name, email, transaction_id, transaction_date, product_id, product_name,
       city, quantity, revenue
FROM retail_cleaned
SEMI JOIN kpi_top_customers USING (customer_id, customer_name)

SELECT * EXCLUDE (source, row_no) REPLACE (
           nullif(customer_name, '') AS customer_name, nullif(product_name, '') AS product_name,
           nullif(category, '') AS category, nullif(purchase_location, '') AS purchase_location,
           nullif(city, '') AS city, nullif(payment_method, '') AS payment_method
       )
FROM retail_cleaned

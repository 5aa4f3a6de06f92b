SELECT slicer_id, coalesce(fsum(revenue), 0) AS total_revenue, count(row_no) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers, favg(revenue) AS avg_order_value,
       favg(discount) * 100 AS avg_discount_pct
FROM report_slicers
LEFT JOIN retail_cleaned
    ON (date_from IS NULL OR transaction_date >= date_from)
    AND (date_to IS NULL OR transaction_date < date_to)
    AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
    AND (coalesce(len(payment_methods), 0) = 0 OR list_contains(payment_methods, payment_method))
GROUP BY slicer_id

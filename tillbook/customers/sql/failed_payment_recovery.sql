SELECT failed.source, failed.row_no, failed.customer_id, failed.product_id, failed.transaction_date AS failed_at,
       sold.source AS recovered_source, sold.row_no AS recovered_row_no, sold.transaction_date AS recovered_at,
       sold.revenue AS recovered_revenue
FROM assessed_reports failed
LEFT JOIN retail_cleaned sold
    ON sold.customer_id = failed.customer_id
    AND sold.product_id = failed.product_id
    AND sold.transaction_date BETWEEN failed.transaction_date AND failed.transaction_date + INTERVAL 72 HOUR
WHERE failed.place = 1 AND failed.broken_rule = 'failed_payment'
    AND failed.customer_id IS NOT NULL AND failed.product_id IS NOT NULL AND failed.transaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY failed.source, failed.row_no ORDER BY sold.transaction_date, sold.source, sold.row_no
) = 1

WITH paid_and_dated AS (
    SELECT * FROM assessed_reports
    WHERE place = 1 AND coalesce(broken_rule, '') NOT IN ('failed_payment', 'invalid_date')
)
SELECT 'rows_loaded_retail_data1' AS metric, count(*) AS value FROM retail_data1
UNION ALL SELECT 'rows_loaded_retail_data2', count(*) FROM retail_data2
UNION ALL SELECT 'rows_loaded_product_details', count(*) FROM product_details
UNION ALL SELECT 'rows_combined', count(*) FROM feed_rows
UNION ALL SELECT 'exact_duplicates', count(*) FROM rejected_rows WHERE reason = 'exact_duplicate'
UNION ALL SELECT 'key_duplicates', count(*) FROM rejected_rows WHERE reason = 'key_duplicate'
UNION ALL SELECT 'failed_payments', count(*) FROM rejected_rows WHERE reason = 'failed_payment'
UNION ALL SELECT 'invalid_dates', count(*) FROM rejected_rows WHERE reason = 'invalid_date'
UNION ALL SELECT 'missing_prices', count(*) FROM rejected_rows WHERE reason = 'missing_price'
UNION ALL SELECT 'invalid_quantities', count(*) FROM rejected_rows WHERE reason = 'invalid_quantity'
UNION ALL SELECT 'unknown_categories', count(*) FROM paid_and_dated WHERE category_unknown
UNION ALL SELECT 'prices_imputed', count(*) FROM paid_and_dated WHERE price_imputed
UNION ALL SELECT 'rows_clean', count(*) FROM retail_cleaned

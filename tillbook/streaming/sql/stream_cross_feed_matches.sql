SELECT a.row_no AS row_no_1, b.row_no AS row_no_2, transaction_id, product_id,
       (epoch_us(b.loaded_at) - epoch_us(a.loaded_at)) // 1000000 AS delay_seconds,
       a.successful <> b.successful AS status_conflict
FROM sale_reports a
JOIN sale_reports b USING (transaction_id, product_id)
WHERE a.source = 'retail_data1' AND b.source = 'retail_data2'
    AND b.loaded_at BETWEEN a.loaded_at - INTERVAL 168 HOUR AND a.loaded_at + INTERVAL 168 HOUR

-- The current master entries as they stood at the start of 2024 and of 2025.
SELECT cutoff, product_id, product_name, category, price
FROM master_rows
JOIN unnest([DATE '2024-01-01', DATE '2025-01-01']) cutoffs(cutoff) ON loaded_at < cutoff
QUALIFY row_no = max(row_no) OVER (PARTITION BY cutoff, product_id)

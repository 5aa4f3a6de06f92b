SELECT * EXCLUDE (loaded_at) FROM master_rows QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)

-- Every feed row with its cleaned values and the first rule that it breaks, whether or not it prevails.
SELECT source, row_no, transaction_id, customer_id, customer_name, report.product_id, repaired.price,
       repaired.product_name, repaired.category, labels.purchase_location, labels.city, dated.transaction_date,
       quantity, labels.payment_method, discounts.discount, masks.email, masks.phone, payment_status,
       repaired.price * quantity * (1 - discounts.discount) AS revenue,
       year(dated.transaction_date)::INTEGER AS year,
       month(dated.transaction_date)::INTEGER AS month,
       monthname(dated.transaction_date) AS month_name,
       quarter(dated.transaction_date)::INTEGER AS quarter,
       loaded_at, sale, place, price_imputed,
       labels.category = 'Unknown' AS category_unknown,
       CASE
           WHEN NOT successful THEN 'failed_payment'
           WHEN dated.transaction_date IS NULL THEN 'invalid_date'
           WHEN repaired.price IS NULL THEN 'missing_price'
           WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
       END AS broken_rule
FROM sale_reports report
JOIN repair_from_master repaired USING (source, row_no)
JOIN standardize_labels labels USING (source, row_no)
JOIN normalize_dates dated USING (source, row_no)
JOIN normalize_discount discounts USING (source, row_no)
JOIN mask_contacts masks USING (source, row_no)

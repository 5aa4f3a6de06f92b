SELECT source, row_no, sold.product_id, sold.price, listed.price AS list_price, price_imputed, revenue,
       if(price_imputed AND list_price IS NOT NULL, list_price * quantity * (1 - discount), revenue) AS restated_revenue
FROM assessed_reports sold
LEFT JOIN product_history listed
    ON listed.product_id = sold.product_id
    AND valid_from <= transaction_date
    AND transaction_date < coalesce(valid_to, 'infinity')
WHERE place = 1 AND broken_rule IS NULL

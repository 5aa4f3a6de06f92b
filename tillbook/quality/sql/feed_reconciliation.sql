WITH kept AS (SELECT * FROM sale_reports QUALIFY place = min(place) OVER (PARTITION BY sale, source)),
paired AS (
    SELECT a.row_no AS row_no_1, b.row_no AS row_no_2, coalesce(a.transaction_id, b.transaction_id) AS transaction_id,
           concat_ws(
               ',',
               CASE WHEN a.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
               CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
               CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
               CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
               CASE WHEN a.purchase_location IS DISTINCT FROM b.purchase_location THEN 'purchase_location' END,
               CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
               CASE WHEN a.payment_method IS DISTINCT FROM b.payment_method THEN 'payment_method' END,
               CASE WHEN a.discount IS DISTINCT FROM b.discount THEN 'discount' END,
               CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
               CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
               CASE WHEN a.payment_status IS DISTINCT FROM b.payment_status THEN 'payment_status' END
           ) AS differences
    FROM (SELECT * FROM kept WHERE source = 'retail_data1') a
    FULL JOIN (SELECT * FROM kept WHERE source = 'retail_data2') b USING (sale)
)
SELECT row_no_1, row_no_2, transaction_id,
       CASE
           WHEN row_no_2 IS NULL THEN 'only_1'
           WHEN row_no_1 IS NULL THEN 'only_2'
           WHEN differences = '' THEN 'identical'
           WHEN contains(differences, 'payment_status') THEN 'status_differs'
           ELSE 'details_differ'
       END AS outcome,
       CASE WHEN outcome NOT IN ('only_1', 'only_2') THEN differences END AS differing_columns
FROM paired

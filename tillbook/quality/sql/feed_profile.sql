WITH cells AS (
    SELECT *, regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped
    FROM (
        SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
        FROM (SELECT * REPLACE (if(price = 0, 0, price) AS price, if(quantity = 0, 0, quantity) AS quantity)
              FROM combine_feeds)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
),
profiled AS (
    SELECT source, column_name
    FROM unnest(['retail_data1', 'retail_data2']) sources(source),
         unnest(['transaction_id', 'customer_id', 'customer_name', 'product_id', 'price', 'product_name', 'category',
                 'purchase_location', 'city', 'transaction_date', 'quantity', 'payment_method', 'discount', 'email',
                 'phone', 'payment_status']) names(column_name)
)
SELECT source, column_name,
       count(cells.source) AS row_count,
       count(cells.source) - count(value) AS null_count,
       count(*) FILTER (stripped = '') AS blank_count,
       count(*) FILTER (stripped NOT IN ('', value)) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value))
           FILTER (column_name NOT IN ('transaction_id', 'customer_id', 'product_id', 'price', 'quantity')))::INTEGER
           AS max_length
FROM profiled
LEFT JOIN cells USING (source, column_name)
GROUP BY ALL

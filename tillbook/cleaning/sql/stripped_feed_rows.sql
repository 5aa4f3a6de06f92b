-- The text columns of every feed row without their outer white space.
SELECT source, row_no,
       regexp_replace(
           COLUMNS(['category', 'purchase_location', 'city', 'transaction_date', 'payment_method', 'discount',
                    'email', 'phone']),
           '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
       )
FROM feed_rows

-- The title case of every city, payment method and product name.
SELECT text,
       array_to_string(
           list_transform(
               regexp_extract_all(text, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda run: upper(run[1]) || lower(run[2:])
           ),
           ''
       ) AS title
FROM (
    SELECT unnest([city, payment_method]) AS text FROM stripped_feed_rows
    UNION
    SELECT product_name FROM feed_rows
)

SELECT source, row_no,
       CASE
           WHEN regexp_full_match(discount, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
               THEN least(1, greatest(0, discount::DOUBLE))
           ELSE 0
       END AS discount
FROM stripped_feed_rows

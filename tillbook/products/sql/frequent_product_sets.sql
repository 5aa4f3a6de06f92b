WITH total AS (SELECT count(DISTINCT transaction_id) AS n, greatest(3, n / 10000) AS needed FROM basket_lines),
twos AS (
    SELECT transaction_id, [held.product_id, line.product_id] AS products
    FROM basket_lines held
    JOIN basket_lines line USING (transaction_id)
    WHERE line.product_id > held.product_id
    QUALIFY count(*) OVER (PARTITION BY held.product_id, line.product_id) >= (SELECT needed FROM total)
),
threes AS (
    SELECT transaction_id, list_append(held.products, product_id) AS products
    FROM twos held
    JOIN basket_lines USING (transaction_id)
    WHERE product_id > held.products[-1]
    QUALIFY count(*) OVER (PARTITION BY held.products, product_id) >= (SELECT needed FROM total)
),
fours AS (
    SELECT transaction_id, list_append(held.products, product_id) AS products
    FROM threes held
    JOIN basket_lines USING (transaction_id)
    WHERE product_id > held.products[-1]
    QUALIFY count(*) OVER (PARTITION BY held.products, product_id) >= (SELECT needed FROM total)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products

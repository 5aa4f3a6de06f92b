WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM basket_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holders AS confidence_a, baskets / b.holders AS confidence_b,
       confidence_a / (b.holders / (SELECT count(DISTINCT transaction_id) FROM basket_lines)) AS lift
FROM lines a
JOIN lines b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING baskets >= 3

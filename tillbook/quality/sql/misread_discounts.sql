SELECT raw_discount, discount, count(*) AS sale_rows, fsum(revenue) AS revenue,
       CASE WHEN meant BETWEEN 0 AND 1 THEN meant END AS likely_discount,
       fsum(price * quantity) * (1 - likely_discount) AS likely_revenue
FROM (
    SELECT raw.discount AS raw_discount, fact.discount, price, quantity, revenue,
           regexp_extract(replace(raw.discount, ',', '.'), '(?i)^([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)%?$', 1) AS digits,
           nullif(digits, '')::DOUBLE AS number,
           if(raw.discount[-1] = '%' OR number > 1, number / 100, number) AS meant
    FROM retail_cleaned fact
    JOIN stripped_feed_rows raw USING (source, row_no)
)
WHERE raw_discount <> '' AND NOT (digits = raw_discount AND number BETWEEN 0 AND 1)
GROUP BY raw_discount, discount, meant

WITH sold AS (
    SELECT product_id, count(*) AS sales, count(*) - count(price) AS unpriced
    FROM feed_rows
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT product_id, count(*) AS entries, count(DISTINCT (product_name, category, price)) AS versions
    FROM master_rows
    GROUP BY ALL
)
SELECT product_id, coalesce(sales, 0) AS feed_rows, coalesce(unpriced, 0) AS unpriced_rows,
       coalesce(entries, 0) AS master_rows, coalesce(versions, 0) AS master_versions,
       CASE
           WHEN entries IS NULL THEN 'unlisted'
           WHEN product_name IS NULL OR category IS NULL OR price IS NULL THEN 'incomplete'
           WHEN sales IS NULL THEN 'unsold'
           ELSE 'ok'
       END AS status
FROM listed
JOIN product_lookup USING (product_id)
FULL JOIN sold USING (product_id)

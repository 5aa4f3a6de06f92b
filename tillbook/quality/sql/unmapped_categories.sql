WITH votes AS (
    SELECT coalesce(lower(stripped.category), '') AS spelling, listed.category, count(*) AS n
    FROM feed_rows sold
    JOIN stripped_feed_rows stripped USING (source, row_no)
    JOIN standardize_labels labels USING (source, row_no)
    LEFT JOIN product_lookup listed ON listed.product_id = sold.product_id
    WHERE labels.category = 'Unknown'
    GROUP BY ALL
)
SELECT spelling, sum(n)::BIGINT AS feed_rows,
       sum(if(category IS NULL, 0, n))::BIGINT AS resolvable_rows,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS suggested_category,
       max(if(category IS NULL, 0, n)) AS suggested_rows
FROM votes
GROUP BY spelling

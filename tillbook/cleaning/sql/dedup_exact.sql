SELECT first.source, first.row_no, * EXCLUDE (first)
FROM (
    SELECT * EXCLUDE (source, row_no), min({'source': source, 'row_no': row_no}) AS first, count(*) AS copies
    FROM combine_feeds
    GROUP BY ALL
)

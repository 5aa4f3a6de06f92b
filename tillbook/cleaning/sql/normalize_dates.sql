WITH pieces AS (
    SELECT source, row_no, transaction_date AS text,
           try_cast(regexp_extract(text, '^(-?\d{1,6})(\.\d+)?$', 1) AS INTEGER) AS serial,
           regexp_extract(
               regexp_replace(text, '^(\d{4}-\d\d?-\d\d?)[ T]([\d:.]+)(Z|[+-]\d\d:\d\d)?$', '\1 \2'),
               '^(.*?)(?: ((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(\.\d{1,6})?)?))?$',
               ['day', 'clock', 'fraction']
           ) AS piece
    FROM stripped_feed_rows
),
days AS (
    SELECT *,
           CASE
               WHEN serial BETWEEN -81182 AND 106751 THEN DATE '1899-12-30' + serial
               WHEN regexp_full_match(piece.day, '\d{4}-\d\d?-\d\d?') THEN try_strptime(piece.day, '%Y-%m-%d')::DATE
               WHEN piece.fraction <> '' THEN NULL
               WHEN regexp_full_match(piece.day, '\d\d?[/-]\d\d?[/-]\d{4}')
                   THEN try_strptime(piece.day, ['%m/%d/%Y', '%d/%m/%Y', '%m-%d-%Y', '%d-%m-%Y'])::DATE
               WHEN regexp_full_match(piece.day, '\d{4}/\d\d?/\d\d?|\d{8}')
                   THEN try_strptime(piece.day, ['%Y/%m/%d', '%Y%m%d'])::DATE
               WHEN regexp_full_match(piece.day, '(\d\d?-[A-Za-z]{3}-|\d\d? [A-Za-z]+ |[A-Za-z]+ \d\d?, )\d{4}')
                   THEN try_strptime(piece.day, ['%d-%b-%Y', '%d %b %Y', '%d %B %Y', '%b %d, %Y', '%B %d, %Y'])::DATE
           END AS sale_day
    FROM pieces
)
SELECT source, row_no,
       CASE
           WHEN sale_day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
               THEN sale_day + coalesce(nullif(piece.clock, ''), '0:00')::TIME
       END AS transaction_date
FROM days

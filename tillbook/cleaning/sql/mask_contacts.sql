SELECT source, row_no,
       CASE
           WHEN contains(raw.email, '@')
               THEN sha256(split_part(raw.email, '@', 1))[:8] || raw.email[strpos(raw.email, '@'):]
           ELSE '***'
       END AS email,
       CASE WHEN length(stripped.phone) >= 4 THEN 'XXXXXX' || right(stripped.phone, 4) ELSE 'XXXXXXXXXX' END AS phone
FROM feed_rows raw
JOIN stripped_feed_rows stripped USING (source, row_no)

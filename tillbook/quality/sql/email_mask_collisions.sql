SELECT masks.email AS masked_email, count(DISTINCT raw.email) AS addresses, count(*) AS feed_rows,
       count(DISTINCT customer_id) AS customers
FROM feed_rows raw
JOIN mask_contacts masks USING (source, row_no)
WHERE contains(raw.email, '@')
GROUP BY masks.email
HAVING addresses > 1

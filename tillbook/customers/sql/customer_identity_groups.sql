WITH RECURSIVE details AS (
    SELECT customer_id, lower(stripped.email) AS email, regexp_replace(raw.phone, '[^0-9]', '', 'g') AS digits
    FROM feed_rows raw
    JOIN stripped_feed_rows stripped USING (source, row_no)
    WHERE customer_id IS NOT NULL
),
contacts AS (
    SELECT *
    FROM (
        SELECT customer_id, email AS contact FROM details WHERE regexp_full_match(email, '[^@]+@[^@]+')
        UNION
        SELECT customer_id, right(digits, 10) FROM details WHERE length(digits) >= 10
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM details
    UNION
    SELECT reachable.customer_id, neighbour.customer_id
    FROM reachable
    JOIN contacts own ON own.customer_id = reachable.other
    JOIN contacts neighbour ON neighbour.contact = own.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id

-- Two spellings are one edit apart if one is the other less a character, or if they agree once both lose the
-- character at the same place. This counts code points, which DuckDB's levenshtein does not.
WITH RECURSIVE cities AS (
    SELECT city, count(*) AS sale_rows, fsum(revenue) AS revenue FROM retail_cleaned WHERE city <> '' GROUP BY city
),
variants AS (
    SELECT city, place, if(place = 0, lower(city), left(lower(city), place - 1) || lower(city)[place + 1:]) AS variant
    FROM (SELECT city, unnest(range(length(lower(city)) + 1)) AS place FROM cities)
),
links AS (
    SELECT DISTINCT a.city, b.city AS other
    FROM variants a
    JOIN variants b ON a.variant = b.variant AND (a.place = b.place OR a.place = 0 OR b.place = 0)
),
reachable AS (
    SELECT city, other FROM links
    UNION
    SELECT reachable.city, links.other FROM reachable JOIN links ON links.city = reachable.other
)
SELECT own.city, own.sale_rows, first(member.city ORDER BY member.sale_rows DESC, member.city) AS canonical_city,
       fsum(member.revenue) AS group_revenue
FROM reachable
JOIN cities own ON own.city = reachable.city
JOIN cities member ON member.city = reachable.other
GROUP BY ALL

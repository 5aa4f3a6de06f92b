-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per distinct character.
WITH wanted AS (
    SELECT trim(regexp_replace(lower(product_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS plain_name, count(*) AS sales
    FROM feed_rows
    ANTI JOIN product_lookup USING (product_id)
    WHERE plain_name <> ''
    GROUP BY ALL
),
known AS (
    SELECT product_id, trim(regexp_replace(lower(product_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name
    FROM product_lookup
    WHERE name <> ''
),
pairs AS (
    SELECT plain_name, product_id,
           CASE
               WHEN strlen(plain_name || name) = length(plain_name || name) THEN levenshtein(plain_name, name)
               ELSE list_transform([list_distinct(string_split(plain_name || name, ''))], lambda alphabet: levenshtein(
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(plain_name, '')], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name, '')], '')
               ))[1]
           END AS distance
    FROM wanted
    JOIN known ON abs(length(plain_name) - length(name)) <= 2
),
nearest AS (
    SELECT * FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY plain_name ORDER BY distance, product_id) = 1
)
SELECT plain_name, sales AS feed_rows, product_id, distance::INTEGER AS distance
FROM wanted
LEFT JOIN nearest USING (plain_name)

WITH entries AS (
    SELECT *, {'name': product_name, 'category': category, 'price': price} AS entry
    FROM master_rows
    QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id, loaded_at)
),
changes AS (
    SELECT * FROM entries QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY product_id ORDER BY loaded_at)
)
SELECT product_id, (row_number() OVER in_time)::INTEGER AS version, product_name, category, price,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY loaded_at)

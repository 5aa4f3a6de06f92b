SELECT * EXCLUDE (loaded_at) FROM feed_rows

SELECT DISTINCT * EXCLUDE (source, row_no) FROM combine_feeds

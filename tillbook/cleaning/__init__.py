"""Build the cleaned sales fact table from raw feeds, with an audit trail for every rejected row."""

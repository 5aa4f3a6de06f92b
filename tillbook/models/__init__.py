"""Models trained on sales data. Each is evaluated on held-out data."""

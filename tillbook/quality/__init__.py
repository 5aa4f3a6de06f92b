"""Data quality diagnostics for the raw feeds, the product master and the cleaned output."""

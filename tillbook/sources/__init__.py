"""Readers for stored feeds and for delivered workbooks and CSV files."""

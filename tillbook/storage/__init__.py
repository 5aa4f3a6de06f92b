"""Atomically updated Parquet tables and CSV exports on any Hadoop-compatible file system."""

"""Readers: Parquet trip tables, headed CSV files and zip archives of CSV
members (scanned on the executors)."""

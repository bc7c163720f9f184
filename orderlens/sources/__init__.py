"""Readers for the raw order feed: Parquet tables, CSV files and raw CSV text."""

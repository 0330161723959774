"""Readers and writers for published tables, raw CSV files, Parquet tables and CSV reports."""

"""Readers that turn Parquet tables, CSV exports and workbooks into raw invoice lines."""

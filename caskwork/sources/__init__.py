"""Readers for Parquet tables, text files, ZIP archives, workbooks and date-range CSV endpoints."""

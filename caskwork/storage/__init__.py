"""Output storage: delimited text, atomically published Parquet tables, and the shared scratch directory."""

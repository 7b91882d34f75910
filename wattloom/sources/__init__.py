"""I/O for Parquet tables, delivered CSV files and shared scratch storage."""

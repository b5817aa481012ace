"""I/O for Parquet tables, atomic releases, CSV files and intermediate results."""

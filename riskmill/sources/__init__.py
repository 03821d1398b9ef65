"""I/O for Parquet and CSV tables, keyed tables and the shared scratch directory."""

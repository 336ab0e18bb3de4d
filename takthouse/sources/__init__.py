"""Data sources for the raw tables: Parquet directories, file streams and databases."""

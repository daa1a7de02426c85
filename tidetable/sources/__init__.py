"""Data sources: record streams, databases, CSV files, Parquet files and in-memory rows."""

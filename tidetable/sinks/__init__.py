"""File sinks for downstream tools: CSV and partitioned Parquet."""

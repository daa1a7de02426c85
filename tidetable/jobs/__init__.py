"""Batch jobs that load source data into storage. Run them with ``python -m tidetable``."""

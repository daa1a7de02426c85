"""Batch reports on change streams and table histories. Each takes and returns DataFrames."""

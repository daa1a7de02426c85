"""Keyed tables stored as plain Parquet directories, with metadata tracking the active ones."""

from tidetable.operators.history import VersionError
from tidetable.table.keyed_table import KeyedTable
from tidetable.table.spec import Conflict, Merge, TableSpec, hash_buckets
from tidetable.table.state import Commit, Progress

__all__ = [
    "Commit",
    "Conflict",
    "KeyedTable",
    "Merge",
    "Progress",
    "TableSpec",
    "VersionError",
    "hash_buckets",
]

"""Change data capture and keyed tables on plain Spark and Parquet."""

from tidetable.operators.envelope import SourceTable
from tidetable.operators.history import History
from tidetable.session import build_session
from tidetable.sources.stream import RecordStream, StartPosition
from tidetable.streaming.consumer import Consumer
from tidetable.table import Conflict, KeyedTable, Merge, TableSpec

__all__ = [
    "Conflict",
    "Consumer",
    "History",
    "KeyedTable",
    "Merge",
    "RecordStream",
    "SourceTable",
    "StartPosition",
    "TableSpec",
    "build_session",
]

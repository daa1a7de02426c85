"""Replicate all database tables that match the selection rules, including tables created later."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.envelope import (
    OPERATIONS,
    SOURCE_TABLE,
    SourceTable,
    read_changes,
)
from tidetable.operators.selection import Selection, select_tables
from tidetable.scratch import staged
from tidetable.session import run_concurrently
from tidetable.sources.literal import create_dataframe
from tidetable.streaming.consumer import Consumer
from tidetable.streaming.replication import ReplicationMode, Replica
from tidetable.table import KeyedTable, Progress, TableSpec
from tidetable.table.spec import DEFAULT_BUCKETS

_COUNT_COLUMNS = [f"{operation}s" for operation in OPERATIONS]
_LOG_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in SOURCE_TABLE),
        *(f"{n} bigint" for n in _COUNT_COLUMNS),
    ]
)


class DatabaseReplica:
    """Manages one ``Replica`` per selected table under ``path``, plus a log of operation counts.

    Tables are discovered at runtime and can't be declared in advance, so they all share
    ``row_schema``. Columns missing from a source table are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selection: Selection,
        row_schema: StructType,
        keys: tuple[str, ...] = ("id",),
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._selection = selection
        self._row_schema = row_schema
        self._keys = keys
        self._buckets = buckets
        self._log = KeyedTable.create(
            spark, f"{path}/log", TableSpec(), StructType.fromDDL(_LOG_SCHEMA)
        )

    def start(
        self,
        consumer: Consumer,
        mode: ReplicationMode,
        extracts: Mapping[SourceTable, DataFrame],
    ) -> StreamingQuery | None:
        """Run the one-time initial load, CDC or both for the selected tables, based on ``mode``."""
        if mode is not ReplicationMode.CHANGES:
            for source in filter(self._selection.selects, extracts):
                self._load(source, extracts[source])
        if mode is ReplicationMode.EXISTING:
            return None
        changes = read_changes(consumer.records(), self._row_schema, keys=self._keys)
        selected_df = select_tables(changes, self._selection)
        projected_df = selected_df.select(
            *SOURCE_TABLE, "row", "operation", "event_time", "seq"
        )
        return consumer.for_each_batch(projected_df, self._apply)

    def replica(self, source: SourceTable) -> Replica:
        """Return a table's replica. Its directory name is sanitized and unique to the table."""
        sanitized_name = re.sub(r"[^\w.]", "_", str(source), flags=re.ASCII)[:100]
        digest = hashlib.sha256(repr((*source,)).encode()).hexdigest()[:12]
        path = f"{self._path}/table-{sanitized_name}-{digest}"
        return Replica(
            self._spark, path, source, self._row_schema, self._keys, self._buckets
        )

    def tables(self) -> list[SourceTable]:
        """List the source tables replicated so far."""
        tables_df = self._log.read().select(*SOURCE_TABLE).distinct()
        return sorted(SourceTable(*row) for row in tables_df.collect())

    def statistics(self) -> DataFrame:
        """Return per-table counts of loads (including extracts), inserts, updates and deletes."""
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return self._log.read().groupBy(*SOURCE_TABLE).agg(*totals)

    def _load(self, source: SourceTable, extract: DataFrame) -> None:
        load_progress = Progress(f"extract of {(*source,)}", 0)
        if not self._log.has_reached(load_progress):
            self.replica(source).load_extract(extract)
            self._record([(*source, extract.count(), 0, 0, 0)], load_progress)

    def _apply(self, batch: DataFrame, progress: Progress) -> None:
        """Apply a batch. Progress is tracked per table, so retries skip tables already updated."""
        with staged(batch) as changes:

            def apply_table_changes(source: SourceTable) -> None:
                table_changes = changes
                for column, name in source._asdict().items():
                    table_changes = table_changes.filter(col(column) == name)
                self.replica(source).apply_changes(table_changes, progress)

            count_exprs = (
                count_if(col("operation") == operation) for operation in OPERATIONS
            )
            table_counts = changes.groupBy(*SOURCE_TABLE).agg(*count_exprs).collect()
            run_concurrently(
                self._spark,
                apply_table_changes,
                [SourceTable(*row[:2]) for row in table_counts],
            )
        self._record(table_counts, progress)

    def _record(self, counts: list[tuple], progress: Progress) -> None:
        self._log.insert(
            create_dataframe(self._spark, counts, _LOG_SCHEMA).coalesce(1),
            progress=progress,
        )

"""Replicate source tables: an optional initial load, then CDC inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_keys
from pyspark.sql.types import LongType, StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tidetable.functions.json_text import get_member_raw_values
from tidetable.functions.sql_text import identifier
from tidetable.operators.envelope import ID_ONLY, SourceTable, is_delete, read_changes
from tidetable.operators.merge import OP, keep_latest
from tidetable.scratch import staged
from tidetable.session import run_concurrently
from tidetable.streaming.consumer import Consumer
from tidetable.table import Conflict, KeyedTable, Progress, TableSpec
from tidetable.table.spec import BUCKET, DEFAULT_BUCKETS, hash_buckets
from tidetable.table.summary import IncrementalSummary

# Replica metadata columns: the event time and stream position of each row's latest change.
CHANGED_AT = "_changed_at"
SEQ = "_seq"

_ENTRY_COLUMNS = (
    "row.*",
    f"event_time AS {CHANGED_AT}",
    f"seq AS {SEQ}",
    f"operation AS {OP}",
)
_INITIAL_LOAD_PROGRESS = Progress("extract", 0)


class ReplicationMode(StrEnum):
    """Whether to replicate existing rows, ongoing changes or both."""

    EXISTING = "existing"
    EXISTING_AND_CHANGES = "existing-and-changes"
    CHANGES = "changes"


class Replica:
    """The stored copy of one source table.

    For each key, the latest change by event time and then stream position is kept, and any change
    overrides the extract. Deletes are kept as tombstones, so late changes cannot restore a row.
    Rows are hashed by key into ``buckets`` partitions, so they never move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: SourceTable,
        row_schema: StructType,
        keys: Sequence[str] = ("id",),
        buckets: int = DEFAULT_BUCKETS,
        keep_versions: int | None = None,
    ) -> None:
        self.source = source
        self.row_schema = row_schema
        self._entry_schema = (
            StructType([*row_schema])
            .add(CHANGED_AT, TimestampType())
            .add(SEQ, LongType())
        )
        spec = TableSpec(
            keys=(*keys,),
            order_by=(CHANGED_AT, SEQ),
            key_partitions=hash_buckets(keys, buckets),
            conflict=Conflict.ORDERING,
            keep_versions=keep_versions,
        )
        self.table = KeyedTable.create(spark, path, spec, self._entry_schema)

    def load_extract(self, extract: DataFrame) -> None:
        """Load the source's existing rows, one per key. Subsequent calls are no-ops."""
        write = (
            self.table.upsert if self.table.state.commits else self.table.bulk_insert
        )
        write(extract.to(self._entry_schema), progress=_INITIAL_LOAD_PROGRESS)

    def apply(self, records: DataFrame, progress: Progress | None = None) -> None:
        """Atomically commit this table's upserts and deletes from a batch of records."""
        self.apply_changes(self.changes(records), progress)

    def changes(self, records: DataFrame) -> DataFrame:
        """Parse ``records`` and return the changes for this table."""
        return read_changes(records, self.row_schema, self.source, self.keys)

    def apply_changes(
        self, changes: DataFrame, progress: Progress | None = None
    ) -> None:
        """Like ``apply``, but for changes already parsed and filtered to this table."""
        self.table.upsert(changes.selectExpr(*_ENTRY_COLUMNS), progress=progress)

    def rebuild(self, archive: DataFrame) -> None:
        """Overwrite the table by replaying the archived payloads in the ``record`` column.

        An archive has no stream positions. Ties on event time are broken by preferring deletes,
        then the greatest payload text, so the result doesn't depend on file order.
        """
        order_by = ["event_time", is_delete(), "record"]
        keys = [f"row.{identifier(key)}" for key in self.keys]
        latest_df = keep_latest(self.changes(archive), keys, order_by)
        entries = latest_df.withColumn("seq", lit(None).cast("long")).selectExpr(
            *_ENTRY_COLUMNS
        )
        self.table.bulk_insert(entries)

    @property
    def keys(self) -> tuple[str, ...]:
        """The source table's key columns."""
        return self.table.spec.keys

    def read(self) -> DataFrame:
        """Return live rows with ``_changed_at``, which is null if unchanged since the extract."""
        metadata_columns = {CHANGED_AT, SEQ, BUCKET}
        data_columns = [
            name for name in self.table.schema.names if name not in metadata_columns
        ]
        return self.table.read().select(*map(identifier, data_columns), CHANGED_AT)


class EvolvingReplica(Replica):
    """A replica whose schema starts with the key and adds each new source column as a string.

    Numbers and booleans keep their JSON text; nested values are stored as null.
    """

    COLUMN_NAME = r"\A[a-z][a-z0-9_]*\z"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: SourceTable,
        key_schema: StructType = ID_ONLY,
        buckets: int = DEFAULT_BUCKETS,
        keep_versions: int | None = None,
    ) -> None:
        super().__init__(
            spark, path, source, key_schema, key_schema.names, buckets, keep_versions
        )

    def apply(self, records: DataFrame, progress: Progress | None = None) -> None:
        """Apply a batch's changes and add any new columns in the same commit."""
        changes = self.changes(records).withColumn(
            "_members", get_member_raw_values("record", "data")
        )
        with staged(changes.selectExpr(*_ENTRY_COLUMNS, "_members")) as entries:
            columns = {
                name: col("_members")[name] for name in self._column_names(entries)
            }
            self.table.upsert(
                entries.withColumns(columns).drop("_members"), progress=progress
            )

    def _column_names(self, entries: DataFrame) -> list[str]:
        name = col("name")
        names_df = (
            entries.select(explode(map_keys("_members")).alias("name"))
            .distinct()
            .filter(name.rlike(self.COLUMN_NAME) & ~name.isin(*self.keys))
        )
        return sorted(row["name"] for row in names_df.collect())


def start_replication(
    consumer: Consumer,
    replica: Replica,
    mode: ReplicationMode,
    extract: DataFrame | None = None,
) -> StreamingQuery | None:
    """Replicate one table. Return the streaming query, or ``None`` in ``EXISTING`` mode."""
    if mode is not ReplicationMode.CHANGES:
        if extract is None:
            raise ValueError(f"mode {mode} needs an extract")
        replica.load_extract(extract)
    return (
        None if mode is ReplicationMode.EXISTING else start_fanout(consumer, [replica])
    )


def start_fanout(
    consumer: Consumer,
    replicas: Sequence[Replica],
    summaries: Sequence[IncrementalSummary] = (),
) -> StreamingQuery:
    """Fan out one stream to several replicas, refreshing ``summaries`` after each batch.

    Each table tracks its own progress. If the job crashes between two tables' commits, the batch
    is replayed and applied only to the tables that haven't committed it.
    """
    spark = consumer.spark

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        if len(replicas) == 1:
            replicas[0].apply(batch, progress)
        else:
            with staged(batch) as records:
                run_concurrently(
                    spark, lambda replica: replica.apply(records, progress), replicas
                )
        for summary in summaries:
            summary.refresh()

    return consumer.for_each_batch(
        consumer.records().select("seq", "data"), process_batch
    )

"""Keep a keyed table up to date from a stream, with one upsert per micro-batch.

This is the simplest form of CDC: every complete row is upserted, regardless of its operation
or source table. Use ``replication`` to also apply deletes.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.envelope import has_non_null_fields, parse_envelope
from tidetable.operators.merge import precombine_with_aggregates
from tidetable.streaming.consumer import Consumer, TableWrite
from tidetable.table import Conflict, KeyedTable, Merge, Progress, TableSpec

logger = logging.getLogger(__name__)

SEQ = "_seq"
APPLIED_ROWS = "applied_rows"
ROW_COLUMNS = ("row.*", "operation", f"seq AS {SEQ}")


@dataclass(frozen=True)
class TableLayout:
    """The target table's storage options (see ``TableSpec``) and its ``name`` in the catalog."""

    partition_by: tuple[str, ...] = ()
    key_partitions: Mapping[str, str] = field(default_factory=dict)
    merge: Merge = Merge.AUTOMATIC
    keep_versions: int | None = None
    name: str | None = None


@dataclass(frozen=True)
class UpsertRules:
    """Rules for validating events and choosing the latest row per key.

    An event must have every ``required`` field (all by default). The latest row by ``order_by``
    and then stream position is kept, regardless of batch boundaries or late arrival.
    """

    row_schema: StructType
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    required: tuple[str, ...] | None = None

    def open_table(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        *extra_fields: StructField,
    ) -> KeyedTable:
        """Create or open the target table."""
        spec = TableSpec(
            self.keys,
            order_by=(*self.order_by, SEQ),
            partition_by=layout.partition_by,
            key_partitions=layout.key_partitions,
            conflict=Conflict.ORDERING,
            merge=layout.merge,
            keep_versions=layout.keep_versions,
        )
        schema = StructType([*self.row_schema, *extra_fields])
        schema.add("operation", StringType()).add(SEQ, LongType())
        table = KeyedTable.create(spark, path, spec, schema)
        if layout.name:
            table.register(layout.name)
        return table

    def envelopes(self, records: DataFrame) -> DataFrame:
        """Parse each record's envelope, extracting only the fields these rules need."""
        return parse_envelope(records, self.row_schema, ["operation"])

    def accepts(self) -> Column:
        """Return a predicate that checks that all key and required fields are non-null."""
        required = self.row_schema.names if self.required is None else self.required
        return has_non_null_fields(list(dict.fromkeys([*self.keys, *required])))

    def rows(self, records: DataFrame) -> DataFrame:
        """Return the accepted records, projected to the target table's schema."""
        return self.envelopes(records).filter(self.accepts()).selectExpr(*ROW_COLUMNS)


def start_upsert(
    consumer: Consumer,
    table_path: str,
    rules: UpsertRules,
    layout: TableLayout = TableLayout(),
) -> StreamingQuery:
    """Upsert the stream into ``table_path``, starting from the consumer's position or checkpoint."""
    table = rules.open_table(consumer.spark, table_path, layout)
    return consumer.for_each_batch(
        rules.rows(consumer.records()), partial(upsert_batch, table)
    )


def upsert_batch(table: KeyedTable, batch: DataFrame, progress: Progress) -> None:
    """Commit a micro-batch, log its row count and read the commit back. Skip empty batches.

    Rows are counted during the write, so the batch is fetched and parsed only once.
    """
    if commit := table.upsert(batch, progress=progress):
        row_count = batch.count() if commit.batch_rows is None else commit.batch_rows
        logger.info("batch %d has %d rows", progress.position, row_count)
        table.confirm(commit)
    elif not table.has_reached(progress):
        logger.info("batch %d has 0 rows", progress.position)


def open_counting_table(
    spark: SparkSession, path: str, rules: UpsertRules
) -> KeyedTable:
    """Create or open a target table with an extra ``applied_rows`` count for each key."""
    return rules.open_table(
        spark, path, TableLayout(), StructField(APPLIED_ROWS, LongType())
    )


def start_counting_upsert(
    consumer: Consumer,
    table: KeyedTable,
    rules: UpsertRules,
    write: TableWrite = KeyedTable.upsert,
) -> StreamingQuery:
    """Upsert a stream into a counting table, keeping a running ``applied_rows`` count per key.

    Counts are kept in Spark's state store, so batches never read the table. They cover only rows
    received under this checkpoint, and a replayed batch starts from the previous batch's state.
    """
    accepted_df = rules.rows(consumer.records())
    aggregates = {APPLIED_ROWS: count("*")}
    aggregated_df = precombine_with_aggregates(
        accepted_df, rules.keys, table.spec.order_by, **aggregates
    )
    return consumer.write_updates(aggregated_df, table, write)

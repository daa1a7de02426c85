"""Consume a source table's commits as a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.merge import OP, VERSION
from tidetable.streaming.consumer import Consumer
from tidetable.table import Conflict, KeyedTable, Progress, TableSpec
from tidetable.table.spec import BUCKET, DEFAULT_BUCKETS, hash_buckets
from tidetable.table.summary import IncrementalSummary

SOURCE_VERSION = "_source_version"


def open_mirror(
    spark: SparkSession,
    path: str,
    keys: tuple[str, ...],
    schema: StructType,
    buckets: int = DEFAULT_BUCKETS,
) -> KeyedTable:
    """Open a mirror table with the source table's keys and only the columns a summary needs.

    Commits contain a row's new values but not its previous ones. The mirror stores those, so the
    source table never has to be scanned.
    """
    bucketing = hash_buckets(keys, buckets)
    spec = TableSpec(
        keys, (SOURCE_VERSION,), conflict=Conflict.ORDERING, key_partitions=bucketing
    )
    return KeyedTable.create(
        spark, path, spec, StructType([*schema]).add(SOURCE_VERSION, LongType())
    )


def start_summary_feed(
    consumer: Consumer, summary: IncrementalSummary
) -> StreamingQuery:
    """Incrementally update a mirror table and its summary from a stream of committed log rows.

    Batches must contain complete commits, in version order. The last consumed version is committed
    with the summary, so rows up to that version are skipped even if the checkpoint is lost.
    """
    mirror = summary.source

    def process_batch(batch: DataFrame, _: Progress) -> None:
        # The mirror's commits reuse the source table's version numbers.
        new_changes = batch.filter(col(SOURCE_VERSION) > mirror.version)
        if (
            latest_version := new_changes.agg(F.max(SOURCE_VERSION)).first()[0]
        ) is not None:
            mirror.upsert(new_changes, version=latest_version)
        summary.refresh()

    changes = consumer.records().withColumnRenamed(VERSION, SOURCE_VERSION)
    mirror_columns = [name for name in mirror.schema.names if name != BUCKET]
    return consumer.for_each_batch(changes.select(*mirror_columns, OP), process_batch)

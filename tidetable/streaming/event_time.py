"""Stateful event-time jobs: window aggregation, sessionization and deduplication.

These jobs process changes that arrive between zero and ``max_lag`` after their event time.
Streams are in arrival order, so a watermark delay slightly above that lag never drops such a
change, and future-dated events cannot advance the watermark. State is therefore bounded by the
lag, and results don't depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, session_window, sha2
from pyspark.sql.streaming import StreamingQuery

from tidetable.filesystem import Folder
from tidetable.functions.times import (
    DAY,
    MINUTE,
    format_interval,
    to_micros,
    micros_between,
)
from tidetable.operators.envelope import CHANGE_KEY, flatten_envelope, read_changes
from tidetable.streaming.consumer import Consumer
from tidetable.table import KeyedTable, TableSpec

MAX_LAG = DAY
# Extra watermark delay to tolerate shards that are read slightly out of sync.
WATERMARK_MARGIN = 10 * MINUTE

_SESSION_SCHEMA = """
    schema_name string, table_name string, id bigint,
    session_window struct<start: timestamp, end: timestamp>, count bigint"""


def filter_on_time_changes(
    records: DataFrame, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Return changes with a lag between zero and ``max_lag``, watermarked on ``event_time``."""
    lag = micros_between("event_time", "arrival_ts")
    changes = flatten_envelope(read_changes(records)).filter(
        lag.between(0, to_micros(max_lag))
    )
    return changes.withWatermark(
        "event_time", format_interval(max_lag + WATERMARK_MARGIN)
    )


def start_window_aggregation(
    consumer: Consumer,
    table_path: str,
    group_by: Sequence[str],
    aggregates: Mapping[str, Column],
    size: timedelta,
    slide: timedelta | None = None,
    max_lag: timedelta = MAX_LAG,
) -> StreamingQuery:
    """Maintain windowed aggregates in a table keyed by ``window_start`` and ``group_by``.

    Each batch upserts the windows it changed, so results are available before a window closes.
    """
    window = F.window(
        "event_time", format_interval(size), format_interval(slide or size)
    )
    aggregated_df = (
        filter_on_time_changes(consumer.records(), max_lag)
        .groupBy(window, *group_by)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(col("window.start").alias("window_start"), *group_by, *aggregates)
    )
    spec = TableSpec(keys=("window_start", *group_by))
    table = KeyedTable.create(consumer.spark, table_path, spec, aggregated_df.schema)
    return consumer.write_updates(aggregated_df, table, KeyedTable.upsert)


def start_sessionization(
    consumer: Consumer, path: str, gap: timedelta, max_lag: timedelta = MAX_LAG
) -> StreamingQuery:
    """Group each key's changes into sessions separated by inactivity longer than ``gap``.

    A session is appended to ``path`` once late changes can no longer extend it.
    """
    changes = filter_on_time_changes(consumer.records(), max_lag)
    sessions = changes.groupBy(
        *CHANGE_KEY, session_window("event_time", format_interval(gap))
    ).count()
    return consumer.append_files(sessions, path)


def read_sessions(consumer: Consumer, path: str, gap: timedelta) -> DataFrame:
    """Read a stopped job's closed sessions from ``path`` and open sessions from its checkpoint."""
    spark = consumer.spark
    sessions = spark.read.schema(_SESSION_SCHEMA).parquet(path)
    if Folder(spark, f"{consumer.checkpoint}/commits").names():
        open_sessions = (
            spark.read.format("statestore").load(consumer.checkpoint).select("value.*")
        )
        sessions = sessions.unionByName(open_sessions)
    return sessions.selectExpr(
        *CHANGE_KEY,
        "session_window.start AS session_start",
        f"timestamp_micros(unix_micros(session_window.end) - {to_micros(gap)}L) AS session_end",
        "count AS change_count",
    )


def start_dedup(
    consumer: Consumer, table_path: str, max_lag: timedelta = MAX_LAG
) -> StreamingQuery:
    """Deduplicate changes by payload and append each one to a table once.

    ``dropDuplicates`` would shuffle all duplicates of a payload to one task, whereas an aggregation
    combines them before the shuffle. A change is new as long as it has appeared in only one batch.
    """
    deduplicated_df = (
        filter_on_time_changes(consumer.records(), max_lag)
        .withColumn("batch_time", current_timestamp())
        .groupBy(
            sha2("data", 256).alias("payload_hash"),
            *CHANGE_KEY,
            "operation",
            "event_time",
        )
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    spec = TableSpec(keys=("payload_hash",))
    table = KeyedTable.create(consumer.spark, table_path, spec, deduplicated_df.schema)
    return consumer.write_updates(deduplicated_df, table, KeyedTable.insert)

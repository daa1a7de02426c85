"""Log input and performance metrics for streaming jobs.

Each log is a table committed with the batch's progress, so a retried batch is logged only once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.functions.times import to_micros, utc, utc_date
from tidetable.operators.merge import has_non_null_key, precombine_with_aggregates
from tidetable.scratch import staged
from tidetable.session import run_concurrently
from tidetable.sources.literal import create_dataframe
from tidetable.streaming.consumer import Consumer
from tidetable.streaming.upsert import ROW_COLUMNS, UpsertRules
from tidetable.table import KeyedTable, Progress, TableSpec

_BATCH_LOG_SCHEMA = """
    batch_id bigint, batch_date date, record_count bigint, accepted_count bigint,
    id_count bigint, new_id_count bigint"""
_PROGRESS_LOG_SCHEMA = """
    batch_id bigint, input_rows bigint, accepted_rows bigint, backlog_rows bigint,
    duration_ms double, rows_per_second double, committed_at timestamp,
    min_latency_ms double, max_latency_ms double"""
_SHARD_LOG_SCHEMA = """
    shard_id string, record_count bigint, payload_bytes bigint, first_seq bigint,
    last_seq bigint"""


def start_upsert_with_batch_log(
    consumer: Consumer, table_path: str, log_path: str, rules: UpsertRules
) -> StreamingQuery:
    """Upsert a stream, logging each batch's input, accepted, distinct key and new key counts.

    Spark's state store tracks the batch in which each key first appeared, avoiding a table read.
    """
    table = rules.open_table(consumer.spark, table_path)
    log = _open_log(consumer.spark, log_path, _BATCH_LOG_SCHEMA)
    has_key = has_non_null_key(rules.keys)
    aggregates = {
        "_records": count("*"),
        "_accepted": count_if("_accepted"),
        "_day": F.min("_day"),
        "_is_new": F.min("_time") == F.max("_time"),
    }

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        with staged(batch) as updates_df:
            # Always run this action: Spark only saves a batch's state when its rows are computed.
            counts = updates_df.agg(
                *(
                    F.max(when(~has_key, col(name)))
                    for name in ("_day", "_records", "_accepted")
                ),
                count_if(has_key),
                count_if(has_key & col("_is_new")),
            ).first()
            log_df = create_dataframe(
                consumer.spark, [(progress.position, *counts)], _BATCH_LOG_SCHEMA
            )
            writes = [
                partial(log.insert, log_df.filter("record_count > 0")),
                partial(
                    table.upsert, updates_df.filter(has_key).select(*table.schema.names)
                ),
            ]
            run_concurrently(
                consumer.spark, lambda write: write(progress=progress), writes
            )

    # Count every record in a keyless per-batch group, and also count accepted records by key.
    grouping_expr = "explode(IF(_accepted, array(_time, NULL), array(_time))) AS _batch"
    exploded_df = (
        rules.envelopes(consumer.records())
        .withColumns({"_accepted": rules.accepts(), "_time": current_timestamp()})
        .select("*", utc_date("arrival_ts").alias("_day"), expr(grouping_expr))
        .withColumn("row", expr("IF(_batch IS NULL, row, NULL)"))
        .selectExpr(*ROW_COLUMNS, "_batch", "_time", "_accepted", "_day")
    )
    aggregated_df = precombine_with_aggregates(
        exploded_df, [*rules.keys, "_batch"], table.spec.order_by, **aggregates
    )
    return consumer.for_each_batch(aggregated_df, process_batch, "update")


def start_upsert_with_progress_log(
    consumer: Consumer,
    table_path: str,
    log_path: str,
    rules: UpsertRules,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Upsert a stream, logging each batch's duration, rate, backlog and arrival-to-commit latency.

    ``clock`` is called when a batch starts and after it commits. For file streams, the backlog is
    the number of records available to this consumer but not yet consumed. For connectors it is null.
    """
    table = rules.open_table(consumer.spark, table_path)
    log = _open_log(consumer.spark, log_path, _PROGRESS_LOG_SCHEMA)
    is_accepted = rules.accepts()
    backlog = _BacklogTracker(
        consumer, taken=log.read().agg(F.sum("input_rows")).first()[0] or 0
    )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        if log.has_reached(progress):
            return
        started_at = clock()
        with staged(batch) as envelopes:
            table.upsert(
                envelopes.filter(is_accepted).selectExpr(*ROW_COLUMNS),
                progress=progress,
            )
            committed_at = clock()
            latency_micros = to_micros(committed_at - utc(1970, 1, 1)) - unix_micros(
                "arrival_ts"
            )
            input_count, accepted_count, *latencies = envelopes.agg(
                count("*"),
                count_if(is_accepted),
                F.min(latency_micros) / 1000,
                F.max(latency_micros) / 1000,
            ).first()
        if input_count:
            elapsed_secs = (committed_at - started_at).total_seconds()
            timing = (
                1000 * elapsed_secs,
                input_count / elapsed_secs if elapsed_secs else None,
            )
            metrics = (
                progress.position,
                input_count,
                accepted_count,
                backlog.after_taking(input_count),
                *timing,
            )
            log_rows = [(*metrics, committed_at, *latencies)]
            log.insert(
                create_dataframe(consumer.spark, log_rows, _PROGRESS_LOG_SCHEMA),
                progress=progress,
            )

    parsed_df = rules.envelopes(consumer.records())
    return consumer.for_each_batch(
        parsed_df.select("seq", "arrival_ts", "row", "operation"), process_batch
    )


class _BacklogTracker:
    """Tracks the backlog incrementally, counting each file's records only when first seen."""

    def __init__(self, consumer: Consumer, taken: int) -> None:
        self._stream = consumer.stream
        self._seen = {*consumer.skipped_files}
        self._waiting = -taken

    def after_taking(self, consumed_count: int) -> int | None:
        if not self._stream.path:
            return None
        new_files = {
            file_id: path
            for file_id, path in self._stream.files().items()
            if file_id not in self._seen
        }
        self._seen.update(new_files)
        self._waiting = max(
            self._waiting + self._stream.count_in(new_files.values()) - consumed_count,
            0,
        )
        return self._waiting


def start_shard_log(consumer: Consumer, log_path: str) -> StreamingQuery:
    """Log per-shard input metrics for each batch without parsing the payloads."""
    log = _open_log(consumer.spark, log_path, _SHARD_LOG_SCHEMA)
    metrics_df = consumer.records().selectExpr(
        "shard_id",
        "1 AS record_count",
        "octet_length(data) AS payload_bytes",
        "seq AS first_seq",
        "seq AS last_seq",
    )
    return consumer.for_each_batch(
        metrics_df,
        lambda batch, progress: log.insert(
            aggregate_shard_log(batch), progress=progress
        ),
    )


def aggregate_shard_log(shard_log: DataFrame) -> DataFrame:
    """Aggregate a shard log to one row per shard."""
    return shard_log.groupBy("shard_id").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def _open_log(spark: SparkSession, path: str, schema_ddl: str) -> KeyedTable:
    return KeyedTable.create(spark, path, TableSpec(), StructType.fromDDL(schema_ddl))

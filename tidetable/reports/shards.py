"""Shard load reports. All records are counted, and payloads are not parsed."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, unix_seconds

from tidetable.functions.times import MINUTE, SECOND, floor_time, utc_date

# The frequent-items sketch error is at most 3.5 / MAX_TRACKED_KEYS of a shard's record count.
MAX_TRACKED_KEYS = 4_096


@dataclass(frozen=True)
class ShardLimits:
    """Per-shard write (``taken_in``) and read (``given_out``) limits, in bytes per second."""

    taken_in: int = 1_000_000
    given_out: int = 2_000_000


def compute_throughput(
    records_df: DataFrame, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Count records and bytes per shard and minute, flagging peak seconds over the write limit."""
    per_second_df = records_df.groupBy(
        "shard_id", floor_time("arrival_ts", SECOND).alias("second")
    ).agg(count("*").alias("records"), F.sum(octet_length("data")).alias("bytes"))
    return per_second_df.groupBy(
        "shard_id", floor_time("second", MINUTE).alias("minute_start")
    ).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("bytes").alias("peak_second_bytes"),
        (F.max("bytes") > limits.taken_in).alias("over_capacity"),
    )


def estimate_required_shards(
    records_df: DataFrame, num_consumers: int, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Return the shard count needed for each day's peak second, and its top key by bytes.

    Grouping sets compute per-second and per-key totals in one scan, as payloads dominate the cost.
    """
    sizes_df = records_df.select(
        utc_date("arrival_ts").alias("arrival_date"),
        unix_seconds("arrival_ts").alias("second"),
        "partition_key",
        octet_length("data").alias("bytes"),
    )
    totals_df = sizes_df.groupingSets(
        [["arrival_date", "second"], ["arrival_date", "partition_key"]],
        "arrival_date",
        "second",
        "partition_key",
    ).agg(F.sum("bytes").alias("bytes"))

    def shard_count_sql(throughput_sql: str, limit: int) -> str:
        return f"({throughput_sql} + {limit - 1:d}) DIV {limit:d}"

    write_shards_sql = shard_count_sql("peak_second_bytes", limits.taken_in)
    read_shards_sql = shard_count_sql(
        f"peak_second_bytes * {num_consumers:d}", limits.given_out
    )
    return (
        totals_df.groupBy("arrival_date")
        .agg(
            expr("sum(bytes) FILTER (WHERE second IS NOT NULL) AS payload_bytes"),
            expr("max(bytes) FILTER (WHERE second IS NOT NULL) AS peak_second_bytes"),
            expr(
                "min(struct(-bytes AS rank, partition_key)) FILTER (WHERE second IS NULL) top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            f"greatest(1L, {write_shards_sql}, {read_shards_sql}) AS shards_needed",
            "top.partition_key AS top_key",
            "-top.rank AS top_key_bytes",
        )
    )


def estimate_hot_keys(records_df: DataFrame, min_share: float) -> DataFrame:
    """Return the keys estimated to account for at least ``min_share`` of their shard's records.

    Each task emits one fixed-size sketch per shard, regardless of key cardinality.
    """
    top_k = math.ceil(2 / min_share)
    return (
        records_df.groupBy("shard_id")
        .agg(
            count("*").alias("shard_records"),
            expr(
                f"approx_top_k(partition_key, {top_k}, {MAX_TRACKED_KEYS}) AS frequent"
            ),
        )
        .selectExpr("*", "inline(frequent) AS (partition_key, approx_records)")
        .filter(col("approx_records") >= col("shard_records") * min_share)
        .select("shard_id", "partition_key", "shard_records", "approx_records")
    )

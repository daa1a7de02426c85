"""Parquet output with Hive-style ``column=value`` partition directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from tidetable.functions.sql_text import identifier
from tidetable.scratch import materialize


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to avoid small files while still splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    (
        rebalance_partitions(df, partition_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, mode="overwrite")
    )


def repartition_by_value(
    df: DataFrame, column: str, spread_by: str, tasks: int
) -> DataFrame:
    """Repartition so each output file holds one value of a low-cardinality, non-null column.

    Each value is allocated a share of ``tasks`` proportional to its row count, and its rows are
    distributed across those partitions by the hash of ``spread_by``.
    """
    shares = materialize(
        df.groupBy(column)
        .count()
        .selectExpr(
            identifier(column), f"ceil({tasks} * count / sum(count) OVER ()) AS _tasks"
        )
        .withColumn("_last_task", F.sum("_tasks").over(Window.orderBy(column)) - 1)
    )
    task_id = col("_last_task") - pmod(xxhash64(spread_by), "_tasks")
    shuffled = df.join(shares, column).repartitionById(
        tasks + shares.count(), task_id.cast("int")
    )
    return shuffled.select(*df.columns)

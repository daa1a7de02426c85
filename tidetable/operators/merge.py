"""Deduplicate, upsert and delete rows by key using joins, window functions and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from tidetable.functions.sql_text import identifier, quote_identifiers
from tidetable.operators.evolution import align_schemas

# System columns of a stored row: its commit metadata, and whether it is a tombstone.
VERSION = "_version_no"
COMMIT_TIME = "_commit_time"
OP = "_op"
SYSTEM_COLUMNS = (OP, VERSION, COMMIT_TIME)
DELETE = "delete"
IS_NOT_DELETED = f"{OP} <> '{DELETE}'"

CHANGE_ORDER = ("event_time", "seq")


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Check that all key columns are non-null."""
    return F.expr(
        " AND ".join([f"{identifier(key)} IS NOT NULL" for key in keys] or ["true"])
    )


def add_commit_metadata(df: DataFrame, version: int, commit_time: str) -> DataFrame:
    """Add the version and commit time columns."""
    return df.withColumns(
        {VERSION: lit(version).cast("long"), COMMIT_TIME: lit(commit_time)}
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row per key according to ``order``. Nulls sort lowest.

    Spark optimizes the rank filter into a window group limit before and after the shuffle, so
    even a hot key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def precombine(
    batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch, keeping the latest row per key according to ``order``.

    Rows with a null in any key column are dropped. Ties are broken by row hash, so the result is
    deterministic across task retries.
    """
    hash_inputs = [
        f"to_json({identifier(name)})" if "map<" in dtype else identifier(name)
        for name, dtype in batch.dtypes
    ]
    row_hash = F.expr(f"xxhash64({', '.join(hash_inputs)})")
    return keep_latest(batch.filter(has_non_null_key(keys)), keys, [*order, row_hash])


def precombine_with_aggregates(
    batch: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with aggregates over all rows for that key."""
    value_cols = [
        name for name in batch.columns if name not in keys and name not in aggregates
    ]
    latest = F.expr(
        f"max_by(struct({quote_identifiers(value_cols)}), struct({quote_identifiers(order)}))"
    )
    return (
        batch.groupBy(*keys)
        .agg(
            latest.alias("_winner"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_winner.*", *aggregates)
    )


def delete_by_key(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in ``keys_df``. Null, unmatched and duplicate keys are ignored."""
    return stored.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def filter_by_keys(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``keys_df``."""
    return stored.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert the latest incoming row per key into the stored rows, merging the schemas.

    The stored side is only used in an anti join, so it is not shuffled as long as the incoming
    key set is small enough for Spark to broadcast.
    """
    stored, incoming = align_schemas(stored, incoming)
    return delete_by_key(stored, incoming, keys).unionByName(
        keep_latest(incoming, keys, order)
    )


def upsert_if_newer(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``upsert``, but keep the stored row if it is strictly newer according to ``order``.

    The result is independent of batch boundaries and batch arrival order.
    """
    stored, incoming = align_schemas(stored, incoming)
    matched = filter_by_keys(stored, incoming, keys).withColumn("_incoming", lit(False))
    candidates = matched.unionByName(incoming.withColumn("_incoming", lit(True)))
    latest = keep_latest(candidates, keys, [*order, "_incoming"]).drop("_incoming")
    return delete_by_key(stored, incoming, keys).unionByName(latest)


def resolve_changes(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key. Deletes have ``deleted`` set to true and null values."""
    is_deleted = col("operation").eqNullSafe(DELETE)
    changes = df.select(
        *keys,
        is_deleted.alias("deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in value_cols),
        *CHANGE_ORDER,
    )
    return keep_latest(changes, keys, CHANGE_ORDER)


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply changes to a snapshot and return the live rows. Changes always take precedence.

    ``event_time`` and ``seq`` come from each key's latest change, and are null for unchanged rows.
    """
    value_cols = [name for name in snapshot.columns if name not in keys]
    combined = snapshot.unionByName(changes, allowMissingColumns=True)
    return (
        resolve_changes(combined, keys, value_cols)
        .filter("NOT deleted")
        .drop("deleted")
    )

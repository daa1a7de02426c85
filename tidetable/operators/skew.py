"""Skew-resistant joins and ordered scans that stay parallel when one key has many of the rows.

Both start from a bounded, hash-based sample. Each key is sampled in proportion to its row count,
so the sample determines its number of buckets and their boundaries. The sample only affects
partitioning; every row still contributes to the result. Its size depends on the number of shuffle
partitions rather than the data volume, which makes it safe to broadcast.

The input is scanned more than once, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidetable.functions.sql_text import identifier, quote_identifiers
from tidetable.session import get_shuffle_partitions

SAMPLES_PER_PARTITION = 8
MAX_SAMPLES = 16_383
_HASH_RANGE = 1 << 62


def sample_by_hash(
    rows: DataFrame, columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Return a deterministic hash sample of about ``sample_size`` distinct rows, never more.

    The rows are counted first so that a hash threshold can filter them during the scan. This
    makes the scan's output independent of the number of input splits.
    """
    fraction = sample_size / max(rows.count(), sample_size)
    row_hash = pmod(xxhash64(*columns), lit(_HASH_RANGE))
    sample_df = (
        rows.select(*columns)
        .filter(row_hash < math.ceil(fraction * _HASH_RANGE))
        .distinct()
    )
    return sample_df.orderBy(row_hash, *columns).limit(sample_size)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Return the keys sampled more than once, with the number of salt buckets for each."""
    sample_df = sample_by_hash(rows, [*keys, *salt_columns], _sample_size(rows))
    return (
        sample_df.groupBy(_null_safe_key(keys))
        .agg(expr("count(*) AS _shares"))
        .filter("_shares > 1")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_columns: Sequence[str],
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table that has few rows per key, salting the hot keys.

    Hot keys are salted by the hash of ``salt_columns`` and their lookup rows are replicated to
    each bucket. Other keys are joined as usual. ``how`` is inner, left, left_semi or left_anti.
    To join the same rows repeatedly, pass a stored ``find_hot_keys`` result as ``hot_keys_df``.
    """
    hot_keys_df = broadcast(
        find_hot_keys(rows, keys, salt_columns) if hot_keys_df is None else hot_keys_df
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_count_df = df.select("*", _null_safe_key(keys)).join(
            hot_keys_df, "_key", "left"
        )
        return with_bucket_count_df.selectExpr(
            "* EXCEPT (_key, _shares)", f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(
        rows,
        f"pmod(xxhash64({quote_identifiers(salt_columns)}), coalesce(_shares, 1L))",
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_shares, 1L) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Scan:
    """A window calculation over the preceding or following rows with the same key.

    ``over`` applies the window function twice: within each range bucket, and across a key's
    buckets after ``summary`` aggregates each to one value. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_preceding(value: Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""
    return Scan(
        value,
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        combine=coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's value. It must be non-null; wrap it in a struct if needed."""
    return Scan(value, lambda col, window: lead(col).over(window), min_by, coalesce)


def max_preceding(value: Column) -> Scan:
    """Build a scan for the maximum value in the preceding rows."""
    return Scan(
        value,
        over=lambda col, window: F.max(col).over(_preceding_frame(window)),
        summary=lambda col, _: F.max(col),
        combine=greatest,
    )


def sum_preceding(value: Column) -> Scan:
    """Build a scan for the sum of the preceding rows, or 0 if there are none."""
    return Scan(
        value,
        over=lambda col, window: F.sum(col).over(_preceding_frame(window)),
        summary=lambda col, _: F.sum(col),
        combine=lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, equivalent to a window over ``keys`` sorted by ``order_by``.

    A plain window sends all rows of a key to one task. This splits each key into range buckets at
    sampled boundaries, scans them in parallel, and merges in the other buckets' aggregates. There
    are at most two aggregate rows per sampled row. ``order_by`` sorts ascending with nulls first
    and must be unique within each key.
    """
    bucketed_df = _slice(rows, keys, order_by)
    bucket_window = Window.partitionBy("_key", "_slice").orderBy(*order_by)
    key_window = Window.partitionBy("_key").orderBy("_slice")
    sort_key = struct(*order_by)
    bucket_aggregates_df = (
        bucketed_df.filter("_is_cut")
        .groupBy("_key", "_slice")
        .agg(
            *(
                scan.summary(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    cross_bucket_df = bucket_aggregates_df.select(
        "_key",
        "_slice",
        struct(
            *(
                scan.over(F.col(name), key_window).alias(name)
                for name, scan in scans.items()
            )
        ).alias("_outside"),
    )
    return (
        bucketed_df.withColumns(
            {name: scan.over(scan.value, bucket_window) for name, scan in scans.items()}
        )
        .join(broadcast(cross_bucket_df), ["_key", "_slice"], "left")
        .select(
            *rows.columns,
            *(
                scan.combine(F.col(name), F.col(f"_outside.{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def _null_safe_key(keys: Sequence[str]) -> Column:
    """Build a struct join key. Structs match on null fields, so null keys can be split too."""
    fields = (f"{identifier(key)} AS part_{index}" for index, key in enumerate(keys))
    return expr(f"struct({', '.join(fields)}) AS _key")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_size(rows: DataFrame) -> int:
    return min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) - 1,
        MAX_SAMPLES,
    )


def _slice(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add the bucket index ``_slice``: the number of its key's boundaries at or before the row."""
    key = _null_safe_key(keys)
    sort_key = f"struct({quote_identifiers(order_by)})"
    boundaries_df = (
        sample_by_hash(rows, [*keys, *order_by], _sample_size(rows))
        .groupBy(key)
        .agg(expr(f"sort_array(collect_list({sort_key})) AS _cuts"))
    )
    bucketed_df = rows.select("*", key, expr("0 AS _slice")).join(
        broadcast(boundaries_df), "_key", "left"
    )
    # Unroll the binary search into one projection per bit to keep it in whole-stage codegen.
    for bit in reversed(range(_sample_size(rows).bit_length())):
        step = 1 << bit
        boundary_reached = f"get(_cuts, _slice + {step - 1}) <= {sort_key}"
        bucketed_df = bucketed_df.withColumn(
            "_slice", expr(f"_slice + IF({boundary_reached}, {step}, 0)")
        )
    return bucketed_df.selectExpr("* EXCEPT (_cuts)", "_cuts IS NOT NULL AS _is_cut")

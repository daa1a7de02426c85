"""Helpers for joining corpus-derived lookup tables back to the corpus rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    count,
    expr,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tidetable.operators.skew import salted_join
from tidetable.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
SIEVE_BITS = 8 * MAX_BROADCAST_BYTES

_BYTES_PER_HASHED_ROW = 48
# Size of each bitmap built by Spark's ``bitmap_construct_agg``.
_BITS_PER_PAGE = 32_768


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
    under: str | None = None,
    sieve: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, choosing the strategy by size.

    The lookup is materialized, in the directory ``under`` if given, and its size is estimated. Up
    to ``MAX_BROADCAST_BYTES`` it is broadcast, which avoids shuffling ``rows``. Above that, both
    sides are shuffled and hot keys are salted using the ``spread_by`` columns. The result is the
    same for every strategy.

    ``sieve`` enables a Bloom-style prefilter, intended for wide, materialized rows of which many
    have no match. A ``SIEVE_BITS``-bit bitmap of the join keys is broadcast instead of the lookup,
    and only rows that pass the filter are shuffled. The filter is skipped when there are more keys
    than bits, because its false positive rate would be too high.
    """
    materialized = materialize(lookup, under)
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW
    n_rows, n_bytes = materialized.select(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(materialized), list(keys), how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        if spread_by:
            return salted_join(df, materialized, keys, how, spread_by)
        return df.join(materialized, list(keys), how)

    if not sieve or n_rows > SIEVE_BITS:
        return shuffle_join(rows)
    candidates, unmatched = _split_by_membership_filter(rows, materialized, keys, under)
    if how in ("inner", "left_semi"):
        return shuffle_join(candidates)
    return shuffle_join(candidates).unionByName(unmatched, allowMissingColumns=True)


def row_key(*extra_cols: str) -> Column:
    """Build a composite key of ``doc_id`` and a content hash, as ids may be null or duplicated."""
    content_hash = xxhash64(
        "text", isnull("text"), to_json(struct("doc_id", *extra_cols))
    )
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content")).alias(
        "row_key"
    )


def exclude_keys(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the documents, unchanged, whose ``key`` is not in single-column ``excluded_keys``."""
    keyed = documents.select(key.alias("key"), struct("*").alias("document"))
    remaining = lookup_join(
        keyed, excluded_keys.toDF("key"), ["key"], "left_anti", sieve=True
    )
    return remaining.select("document.*")


def unpack_struct(rows: DataFrame, struct_col: str, **changes: Column) -> DataFrame:
    """Expand a struct into top-level columns, adding or replacing the fields in ``changes``.

    Operators wrap input rows in a struct to avoid name collisions with their internal columns.
    """
    updated = col(struct_col)
    for name, value in changes.items():
        updated = updated.withField(name, value)
    return rows.select(updated.alias(struct_col)).select(f"{struct_col}.*")


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def _split_by_membership_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], under: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the lookup's keys."""
    # Cast to the lookup's key types, because equal numbers of different types hash differently.
    cast_keys = (col(key).try_cast(lookup.schema[key].dataType) for key in keys)
    bit_index = pmod(xxhash64(*cast_keys), lit(SIEVE_BITS))
    page = floor(bit_index / _BITS_PER_PAGE).alias("page")
    bit = (bit_index % _BITS_PER_PAGE).alias("bit")
    bitmap = lookup.select(page, bit).groupBy("page").agg(bitmap_construct_agg("bit"))
    bitmap = materialize(bitmap.toDF("page", "bits"), under)
    probed = rows.select(page, bit, struct("*").alias("row"))
    probed = probed.join(broadcast(bitmap), "page", "left")
    byte_sql = "int(conv(hex(substring(bits, int(bit DIV 8) + 1, 1)), 16, 10))"
    is_set = expr(f"getbit(coalesce({byte_sql}, 0), int(bit % 8)) = 1")
    return probed.filter(is_set).select("row.*"), probed.filter(~is_set).select("row.*")

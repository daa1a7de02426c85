"""Size-bounded sharding with extendible hashing, using only built-in functions.

A bucket holds the rows that share a hash prefix, and is split on the next bit only if it exceeds
the size limit. A bucket's id is its prefix with a leading 1 bit: the whole corpus is bucket 1, and
bucket ``n`` splits into ``2n`` and ``2n + 1``. As a corpus grows, shards that remain within the
limit keep their ids and their rows.

The directory maps every prefix of a given length to its shard. Buckets that must split deeper get
additional directory levels of their own, so the directory as a whole never doubles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tidetable.llm.lookups import lookup_join, unpack_struct
from tidetable.scratch import materialize, temporary_path
from tidetable.session import get_shuffle_partitions

MAX_SHARD_BYTES = 32 << 20

# The high bits of a hash come from the id, and the low bits from the text to split duplicate ids.
_ID_BITS, _TEXT_BITS = 32, 29
HASH_BITS = _ID_BITS + _TEXT_BITS
# Extra bits in the first level beyond what an even split needs, and bits added by each later level.
_SPARE_BITS, _BITS_PER_LEVEL = 3, 8
_SIZE_COLUMNS = ("shard_rows", "shard_bytes")
# Statistics for a single-row bucket. A bucket whose min and max hashes are equal can't be split.
_ROW_STATS_EXPRS = (
    "1L AS shard_rows",
    "n_bytes AS shard_bytes",
    "hash AS low",
    "hash AS high",
)


@dataclass(frozen=True)
class ShardDirectory:
    """Maps hash prefixes to shards.

    ``shards`` has ``shard_id``, ``depth`` (in bits), ``shard_rows``, ``shard_bytes`` and ``level``
    (the prefix length of the shard's directory entries). Empty shards are included so that any row
    can be assigned.
    """

    shards: DataFrame
    levels: tuple[int, ...]

    def slots(self) -> DataFrame:
        """Return the directory entries. A shard whose depth is less than its level has several."""
        extra_bits = "level - depth"
        slots_sql = f"sequence(shiftleft(shard_id, {extra_bits}), shiftleft(shard_id + 1, {extra_bits}) - 1)"
        return self.shards.selectExpr(f"explode({slots_sql}) AS slot", "shard_id")

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``shard_id``, replacing any existing column of that name."""
        slots = array(*(_bucket(row_hash(), level) for level in self.levels))
        probes = documents.select(
            struct("*").alias("document"), explode(slots).alias("slot")
        )
        assigned = lookup_join(probes, self.slots(), ["slot"], "inner")
        return unpack_struct(assigned, "document", shard_id=col("shard_id"))


def row_hash() -> Column:
    """Return the hash of ``doc_id`` and ``text`` that determines a document's shard."""
    id_bits = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    text_bits = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return shiftleft(id_bits, _TEXT_BITS).bitwiseOR(text_bits)


def text_bytes() -> Column:
    """Return the size of ``text`` in UTF-8 bytes, or 0 if it is null."""
    return zeroifnull(octet_length("text")).cast("long")


def plan_shards(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Build a shard directory in which each shard holds at most ``max_bytes`` of text.

    A shard exceeds the limit only if it can't be split: it holds a single oversized text, or
    duplicate rows with the same ``doc_id`` and ``text``. Null ids and texts are hashed like any
    other value. A bucket exactly at the limit is not split, and empty input gives one empty shard.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with temporary_path(documents.sparkSession, "shard-plan") as work_dir:
        row_sizes = documents.select(
            row_hash().alias("hash"), text_bytes().alias("n_bytes")
        )
        pending = materialize(row_sizes, work_dir)
        root = materialize(
            _totals(pending.selectExpr("*", *_ROW_STATS_EXPRS).groupBy())
        )
        total_bytes, needs_split = root.select(
            "shard_bytes", _is_oversized(max_bytes)
        ).first()
        if not needs_split:
            root_shard = root.selectExpr(
                "1L AS shard_id", "0 AS depth", *_SIZE_COLUMNS, "0 AS level"
            )
            return ShardDirectory(root_shard, (0,))

        shards_by_level, prev_level, level = (
            {},
            0,
            (total_bytes // max_bytes).bit_length() + _SPARE_BITS,
        )
        while True:
            level = min(level, HASH_BITS)
            buckets = materialize(
                _split_oversized_buckets(pending, prev_level, level, max_bytes)
            )
            shards_by_level[level] = buckets.filter("NOT is_oversized").select(
                "shard_id", "depth", *_SIZE_COLUMNS, lit(level).alias("level")
            )
            oversized = buckets.filter(f"is_oversized AND depth = {level}").select(
                "shard_id"
            )
            if oversized.isEmpty():
                return ShardDirectory(
                    reduce(DataFrame.union, shards_by_level.values()),
                    tuple(shards_by_level),
                )
            assigned = pending.withColumn("shard_id", _bucket(col("hash"), level))
            pending = materialize(
                lookup_join(assigned, oversized, ["shard_id"], "left_semi"), work_dir
            )
            prev_level, level = level, level + _BITS_PER_LEVEL


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Write each shard from ``plan_shards`` as one Parquet file in ``<path>/shard_id=<number>``.

    The path must not exist yet. All columns are written; an existing ``shard_id`` is replaced.
    """
    directory = plan_shards(documents, max_bytes)
    # Shard ids are nearly consecutive, so modulo partitioning is more balanced than hashing.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    partition_id = expr(f"int(shard_id % {n_partitions})")
    repartitioned = directory.assign(documents).repartitionById(
        n_partitions, partition_id
    )
    repartitioned.write.partitionBy("shard_id").parquet(path)
    return directory


def _bucket(hash_col: Column, depth: int) -> Column:
    return shiftright(hash_col, HASH_BITS - depth).bitwiseOR(
        lit(1 << depth).cast("long")
    )


def _totals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _SIZE_COLUMNS)
    return grouped.agg(
        *sums, F.min("low").alias("low"), F.max("high").alias("high"), *extra_aggs
    )


def _is_oversized(max_bytes: int) -> Column:
    return expr(f"shard_bytes > {max_bytes} AND low < high")


def _split_oversized_buckets(
    rows: DataFrame, prev_level: int, level: int, max_bytes: int
) -> DataFrame:
    """Return both children of every oversized bucket from depth ``prev_level`` down to ``level``.

    Rows are aggregated once, at the deepest level, and then rolled up into shallower buckets.
    """
    leaf_id = _bucket(col("hash"), level).alias("cell")
    leaves = _totals(rows.selectExpr("hash", *_ROW_STATS_EXPRS).groupBy(leaf_id))
    ancestors = leaves.selectExpr(
        "*", f"explode(sequence({prev_level + 1}, {level})) AS depth"
    )
    ancestor_id = expr(f"shiftright(cell, {level} - depth) AS id")
    buckets = _totals(ancestors.groupBy("depth", ancestor_id))
    child_stats = struct(*_SIZE_COLUMNS, _is_oversized(max_bytes).alias("is_oversized"))
    children = map_from_entries(collect_list(struct("id", child_stats))).alias("halves")
    parents = _totals(
        buckets.groupBy("depth", expr("shiftright(id, 1) AS parent")), children
    )
    return (
        parents.filter(_is_oversized(max_bytes))
        .selectExpr(
            "depth", "halves", "explode(array(2 * parent, 2 * parent + 1)) AS shard_id"
        )
        .selectExpr("shard_id", "depth", "try_element_at(halves, shard_id) AS half")
        .select("shard_id", "depth", "half.*")
        .fillna({"shard_rows": 0, "shard_bytes": 0, "is_oversized": False})
    )

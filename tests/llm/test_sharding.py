"""Test extendible hash sharding against a recursive reference implementation."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.comparing import assert_same_rows, get_physical_plan, plain_rows
from tests.llm.samples import documents, read_table_rows, with_conflicting_columns
from tidetable.llm.queries import document_shards, read_table
from tidetable.llm.sharding import (
    HASH_BITS,
    plan_shards,
    row_hash,
    text_bytes,
    write_shards,
)


def split_until_fit(
    rows: list[tuple[int, int]], max_bytes: int, bucket: int = 1
) -> list[tuple]:
    depth = bucket.bit_length() - 1
    size = sum(size for _, size in rows)
    if size <= max_bytes or len({hash_value for hash_value, _ in rows}) == 1:
        return [(bucket, depth, len(rows), size)]
    return [
        shard
        for bit in (0, 1)
        for shard in split_until_fit(
            [row for row in rows if row[0] >> (HASH_BITS - depth - 1) & 1 == bit],
            max_bytes,
            2 * bucket + bit,
        )
    ]


def assert_minimal_and_complete(df, max_bytes: int) -> list[tuple]:
    directory = plan_shards(df, max_bytes)
    expected = split_until_fit(
        plain_rows(df.select(row_hash(), text_bytes())), max_bytes
    )
    assert_same_rows(plain_rows(directory.shards.drop("level")), expected)
    shard_stats_df = (
        directory.assign(df).groupBy("shard_id").agg(count("*"), F.sum(text_bytes()))
    )
    assert_same_rows(
        plain_rows(shard_stats_df),
        [(shard_id, n, size) for shard_id, _, n, size in expected if n],
    )
    assert "EvalPython" not in get_physical_plan(shard_stats_df)
    return expected


def test_only_oversized_buckets_split(spark, corpus_dir, either_join):
    shards = assert_minimal_and_complete(
        read_table(spark, corpus_dir, "documents"), 40_000
    )
    assert len({depth for _, depth, _, _ in shards}) > 2
    assert max(size for *_, size in shards) <= 40_000


def test_only_unsplittable_shards_exceed_size_limit(spark):
    rows = [(i, "é" * 10) for i in range(100)]
    rows += [(None, f"text {i:05}") for i in range(100)]
    rows += [
        (100, None),
        (101, ""),
        (102, "x" * 100),
        (103, "x" * 1_000_000),
        *[(104, "x" * 60)] * 3,
    ]
    shards = assert_minimal_and_complete(
        with_conflicting_columns(documents(spark, rows)), 100
    )
    assert sorted((n, size) for _, _, n, size in shards if size > 100) == [
        (1, 1_000_000),
        (3, 180),
    ]


def test_rows_stay_in_same_or_descendant_shard_as_corpus_grows(spark):
    def get_shard_assignments(num_docs: int) -> dict[int, str]:
        df = documents(spark, [(i, "x" * 10) for i in range(num_docs)])
        return {
            row.doc_id: bin(row.shard_id)
            for row in plan_shards(df, 200).assign(df).collect()
        }

    before = get_shard_assignments(300)
    after = get_shard_assignments(360)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert {after[doc_id] == shard for doc_id, shard in before.items()} == {True, False}


def test_writes_one_file_per_shard_and_preserves_rows(spark, small_dir, tmp_path):
    input_df = read_table(spark, small_dir, "documents")
    path = tmp_path / "shards"
    directory = write_shards(
        input_df.withColumn("shard_id", lit("stale")), str(path), 100_000
    )
    non_empty_shards = directory.shards.filter("shard_rows > 0").collect()
    assert sorted(file.parent.name for file in path.rglob("*.parquet")) == sorted(
        f"shard_id={shard.shard_id}" for shard in non_empty_shards
    )
    assert_same_rows(
        plain_rows(spark.read.parquet(str(path)).drop("shard_id")), plain_rows(input_df)
    )


def test_corpus_within_size_limit_produces_one_shard(spark, small_dir):
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, size, 1, 0, len(sizes), sum(sizes.values()))
        for doc_id, size in sizes.items()
    ]
    assert_same_rows(plain_rows(document_shards(spark, small_dir)), expected)


def test_empty_input_produces_one_empty_shard(spark, tmp_path):
    directory = write_shards(documents(spark, []), str(tmp_path / "shards"))
    assert plain_rows(directory.shards) == [(1, 0, 0, 0, 0)]

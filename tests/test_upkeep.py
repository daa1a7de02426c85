"""Tests for how table maintenance affects files. Model-based tests cover row preservation."""

from __future__ import annotations

import shutil
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.comparing import plain_rows
from tidetable import KeyedTable, TableSpec
from tidetable.table import VersionError, compaction, hash_buckets, upkeep
from tidetable.table.summary import IncrementalSummary


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable.create(spark, str(tmp_path), TableSpec(keys=("id",)))
    table.bulk_insert(make_range_df(spark, 0, 100_000))
    return table


def make_range_df(spark, start: int, end: int):
    ids_df = spark.range(start, end, numPartitions=1)
    return ids_df.selectExpr("id", f"xxhash64(id, {end}) AS value")


def get_base_file_row_counts(table: KeyedTable) -> dict[Path, int]:
    counts_df = table.snapshot().base_scan().groupBy("_metadata.file_path").count()
    return {
        Path(path.removeprefix("file:")): row_count
        for path, row_count in plain_rows(counts_df)
    }


def simulate_failed_write(table: KeyedTable) -> None:
    """Fail a write before it commits, leaving an orphan data directory."""
    table.audit = lambda _: 1 / 0
    with pytest.raises(ZeroDivisionError):
        table.upsert(make_range_df(table.spark, 0, 5))
    table.audit = None


def test_small_commits_stay_pending_and_large_commits_trigger_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(compaction, "FOLD_MIN_COMMITS", 2)
    for num_rows in range(1, 5):
        table.confirm(table.upsert(make_range_df(spark, 0, num_rows)))
    assert len(table.state.pending_at(table.version)) == 4
    assert (
        table.read(3).filter("id = 0").first().value
        == make_range_df(spark, 0, 2).first().value
    )

    table.upsert(make_range_df(spark, 50_000, 150_000))
    assert not table.state.pending_at(table.version)
    assert table.read().count() == 150_000


def test_compaction_is_idempotent(spark, table):
    table.delete(make_range_df(spark, 0, 10))
    upkeep.compact(table)
    state = table.state
    upkeep.compact(table)
    assert table.state == state
    assert table.snapshot().base().count() == 99_990


def test_resize_files_balances_duplicate_rows_and_skips_well_sized_partitions(
    spark, tmp_path
):
    table = KeyedTable.create(spark, str(tmp_path), TableSpec(partition_by=("day",)))
    fragmented_df = spark.range(0, 9000, numPartitions=12)
    table.bulk_insert(fragmented_df.selectExpr("id % 2 AS day", "0 AS same"))
    table.insert(
        spark.range(0, 10, numPartitions=1).selectExpr("2L AS day", "0 AS same")
    )
    files_before = get_base_file_row_counts(table)
    upkeep.resize_files(table, 1000)

    row_counts = defaultdict(list)
    for path, row_count in get_base_file_row_counts(table).items():
        row_counts[path.parent.name].append(row_count)
        assert (path in files_before) == (path.parent.name == "day=2")
    assert len(row_counts["day=0"]) == len(row_counts["day=1"]) == 5
    assert all(
        880 <= row_count <= 920
        for row_count in row_counts["day=0"] + row_counts["day=1"]
    )


def test_clustered_files_are_sorted_and_do_not_overlap(table):
    upkeep.cluster(table, ["value"], file_bytes=150_000)
    values_per_file = sorted(
        pq.ParquetFile(path).read()["value"].to_pylist()
        for path in get_base_file_row_counts(table)
    )
    assert len(values_per_file) > upkeep.MIN_CLUSTER_FILES
    assert all(values == sorted(values) for values in values_per_file)
    assert all(low[-1] <= high[0] for low, high in pairwise(values_per_file))


def test_clustering_sorts_within_each_partition(spark, tmp_path):
    table = KeyedTable.create(
        spark, str(tmp_path), TableSpec(keys=("id",), partition_by=("half",))
    )
    table.bulk_insert(
        make_range_df(spark, 0, 20_000).selectExpr("*", "string(id % 2) AS half")
    )
    upkeep.cluster(table, ["value"])
    for path in get_base_file_row_counts(table):
        values = pq.ParquetFile(path).read()["value"].to_pylist()
        assert values == sorted(values)


def test_expired_versions_are_rejected_and_purged(spark, table):
    table.upsert(make_range_df(spark, 0, 10))
    table.delete(make_range_df(spark, 0, 5))
    upkeep.expire_history(table, 2)
    for operation in (table.read, table.restore, table.written_after):
        with pytest.raises(VersionError):
            operation(1)
    assert upkeep.read_all_stored_rows(table).count() == 100_005
    state = table.state
    upkeep.expire_history(table, 2)
    assert table.state == state


def test_versions_expire_only_when_retention_is_configured(spark, table):
    for num_rows in range(1, 4):
        table.upsert(make_range_df(spark, -num_rows, 0))
    assert len(table.state.commits) == 4
    table = KeyedTable.create(
        spark, table.path, TableSpec(keys=("id",), keep_versions=2)
    )
    table.confirm(table.upsert(make_range_df(spark, -4, 0)))
    assert [commit.version for commit in table.state.commits] == [4, 5]
    assert [table.read(version).count() for version in (4, 5)] == [100_003, 100_004]


def test_small_commit_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    spec = TableSpec(keys=("id",), key_partitions=hash_buckets(["id"], 32))
    table = KeyedTable.create(spark, str(tmp_path / "table"), spec)
    table.bulk_insert(make_range_df(spark, 0, 100_000))
    summary = IncrementalSummary(
        table, str(tmp_path / "totals"), {"odd": expr("pmod(id, 2)")}
    )
    summary.refresh()
    table.upsert(make_range_df(spark, -1, 1))

    # Corrupt the files in unaffected buckets so that reading any of them fails the test.
    affected_buckets = {
        f"_bucket={row['_bucket']}" for row in table.written_after(1).collect()
    }
    unaffected_files = {
        file: file.read_bytes()
        for file in get_base_file_row_counts(table)
        if file.parent.name not in affected_buckets
    }
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    summary.refresh()
    upkeep.compact(table)
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    assert sorted(plain_rows(summary.read())) == [(0, 50_000), (1, 50_001)]
    row_counts = get_base_file_row_counts(table)
    assert (
        unaffected_files.keys() <= row_counts.keys()
        and sum(row_counts.values()) == 100_001
    )
    assert (
        sum(
            row_count
            for file, row_count in row_counts.items()
            if file not in unaffected_files
        )
        < 7_000
    )


def test_clean_preserves_potentially_in_flight_writes(spark, table):
    simulate_failed_write(table)
    upkeep.clean(table)
    assert upkeep.read_all_stored_rows(table).count() == 100_005
    table.upsert(make_range_df(spark, 0, 1))
    assert upkeep.clean(table) == []
    assert upkeep.read_all_stored_rows(table).count() == 100_001


def test_clean_reports_orphan_dirs_from_other_runs_without_deleting(spark, table):
    simulate_failed_write(table)
    table.upsert(make_range_df(spark, 0, 1))
    (orphan_dir,) = upkeep.clean(KeyedTable(spark, table.path))
    assert spark.read.parquet(orphan_dir).count() == 5


def test_erase_keys_rewrites_only_dirs_with_matching_keys(spark, table):
    table.upsert(make_range_df(spark, -3, 0))
    simulate_failed_write(table)
    files_before = get_base_file_row_counts(table)
    assert upkeep.erase_keys(table, make_range_df(spark, -3, 0)) == []
    assert get_base_file_row_counts(table) == files_before
    assert (table.read().count(), upkeep.read_all_stored_rows(table).count()) == (
        100_000,
        100_005,
    )


def test_erase_keys_on_reopened_table_reports_dirs_still_containing_keys(spark, table):
    simulate_failed_write(table)
    original_dirs = {
        table.files.path_of(directory) for directory in table.files.versions_by_folder()
    }
    for _ in range(2):
        remaining_dirs = upkeep.erase_keys(
            KeyedTable(spark, table.path), make_range_df(spark, 0, 2)
        )
        assert (
            set(remaining_dirs) == original_dirs
            and len(table.files.versions_by_folder()) == 4
        )
    for directory in remaining_dirs:
        shutil.rmtree(directory.removeprefix("file:"))
    stored_df = upkeep.read_all_stored_rows(table)
    assert stored_df.filter("id < 2").isEmpty()
    assert sorted(plain_rows(stored_df.filter("_version_no = 2").select("id"))) == [
        (2,),
        (3,),
        (4,),
    ]
    assert table.read().groupBy("_version_no").count().collect() == [(1, 99_998)]

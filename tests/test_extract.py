"""Tests for database extracts and partitioned output."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import assert_same_rows, plain_rows
from tidetable import KeyedTable, SourceTable
from tidetable.jobs.extract import folder_name, full_load, migrate
from tidetable.operators.selection import Selection, TablePattern
from tidetable.session import scoped_settings
from tidetable.sinks.partitioned import overwrite_partitions
from tidetable.sources.database import DEFAULT_NUM_RANGES, JdbcDatabase, ParquetDatabase
from tidetable.sources.literal import create_dataframe

PERSONS = SourceTable("public", "person_source")


def test_jdbc_predicates_split_table_into_balanced_disjoint_ranges(spark, tmp_path):
    """Stub the JDBC reader so the generated queries run in Spark SQL instead of a database."""
    ids = [(None,), (-(2**63),), (2**63 - 1,), *zip(range(97))]
    spark.sql("CREATE DATABASE IF NOT EXISTS remote")
    create_dataframe(spark, ids, "id bigint").write.saveAsTable("remote.things")
    range_sizes = []

    def fake_jdbc(url, relation, predicates, properties):
        queries = [
            f"SELECT * FROM {relation} WHERE {where}"
            for where in predicates or ["true"]
        ]
        range_sizes.extend(spark.sql(query).count() for query in queries if predicates)
        return spark.sql(" UNION ALL ".join(queries))

    database = JdbcDatabase(
        SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc)), "jdbc:stand-in"
    )
    with scoped_settings(spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
        assert (
            database.read(SourceTable("remote", "things")).count()
            == sum(range_sizes)
            == 100
        )
        assert len(range_sizes) == DEFAULT_NUM_RANGES
        range_sizes.clear()
        table = full_load(
            database, SourceTable("remote", "things"), str(tmp_path), "id", 4
        )
    assert_same_rows(plain_rows(table.read().select("id")), ids)
    assert range_sizes == [26, 25, 25, 24]
    assert sorted(plain_rows(table.read().groupBy("range_no").count())) == [
        *enumerate(range_sizes)
    ]


def test_ranges_are_balanced_for_keys_beyond_double_precision(spark, tmp_path):
    spark.range(2**63 - 201, 2**63 - 1).write.parquet(
        str(tmp_path / "person_source.parquet")
    )
    table = full_load(
        ParquetDatabase(spark, str(tmp_path)), PERSONS, f"{tmp_path}/copy", "id", 8
    )
    assert sorted(plain_rows(table.read().groupBy("range_no").count())) == [
        *enumerate([25] * 8)
    ]


def test_full_load_does_not_commit_on_row_count_mismatch(spark, small_dir, tmp_path):
    class OvercountingDatabase(ParquetDatabase):
        def count(self, table):
            return super().count(table) + 1

    with pytest.raises(RuntimeError, match="the source has"):
        full_load(
            OvercountingDatabase(spark, small_dir), PERSONS, str(tmp_path), "id", 2
        )
    assert not KeyedTable(spark, str(tmp_path)).state.commits


def test_migrate_copies_selected_tables_idempotently(spark, untidy_dir, tmp_path):
    database = ParquetDatabase(spark, untidy_dir)
    selection = Selection(
        [TablePattern("public", "%ion")], exclude=[TablePattern("", "nat%")]
    )
    first, second = (
        plain_rows(migrate(spark, database, selection, str(tmp_path))) for _ in "12"
    )
    assert first == second == [("public", "region", 3, 2, 1, 2)]
    assert [table_dir.name for table_dir in (tmp_path / "public").iterdir()] == [
        "region"
    ]
    source_df = database.read(SourceTable("public", "region"))
    target_df = (
        KeyedTable(spark, str(tmp_path / "public/region"))
        .read()
        .select(*source_df.columns)
    )
    assert target_df.dtypes == source_df.dtypes
    assert_same_rows(plain_rows(target_df), plain_rows(source_df))


@pytest.mark.parametrize("name", ["..", "a/../b", "/etc", "a*"])
def test_folder_name_prevents_path_traversal(name):
    assert not set(folder_name(name)) & set("./*")


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def list_partition_files(day: int) -> set[Path]:
        return set((tmp_path / f"day={day}").glob("*.parquet"))

    overwrite_partitions(
        spark.range(10).selectExpr("id", "id % 2 AS day"), str(tmp_path), ["day"]
    )
    files_before = list_partition_files(0)
    overwrite_partitions(
        spark.range(1).selectExpr("id", "1L AS day"), str(tmp_path), ["day"]
    )
    assert list_partition_files(0) == files_before and len(files_before) == 1
    assert spark.read.parquet(str(tmp_path)).count() == 6

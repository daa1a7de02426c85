"""Tests for KeyedTable writes, schema evolution and transactional guarantees."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, FloatType, LongType, ShortType, StructType

from tests.comparing import get_physical_plan, plain_rows
from tidetable import Conflict, KeyedTable, Merge, TableSpec
from tidetable.functions.times import DAY, utc
from tidetable.jobs.sql import rows_committed_on, run_sql
from tidetable.jobs.tables import apply_corrections, evolve_table, recover_deleted
from tidetable.operators.evolution import SchemaError
from tidetable.session import scoped_settings
from tidetable.sources.literal import create_dataframe
from tidetable.table import Progress, VersionError, hash_buckets, upkeep, writing

SPEC = TableSpec(keys=("id",), order_by=("age",))
NARROW_SCHEMA = "id string, name string, age int"
MARCH_2 = utc(2025, 3, 2)


@pytest.fixture
def batch(spark):
    return lambda *rows, schema=NARROW_SCHEMA: create_dataframe(spark, rows, schema)


@pytest.fixture
def create(spark, tmp_path, batch):
    def create_seeded_table(**overrides) -> KeyedTable:
        table = KeyedTable.create(
            spark, str(tmp_path / "table"), replace(SPEC, **overrides)
        )
        table.overwrite(
            batch(("1", "Ines", 25), ("2", "Olaf", 30), ("3", "Uma", 35)), at=MARCH_2
        )
        return table

    return create_seeded_table


def read_table_rows(table: KeyedTable, version: int | None = None) -> list[tuple]:
    """Reopen the table from its path and return its sorted rows at the given version."""
    snapshot = KeyedTable(table.spark, table.path).snapshot(version)
    return sorted(
        plain_rows(snapshot.rows().select(*snapshot.columns.schema.names)), key=repr
    )


def list_data_files(table: KeyedTable) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("conflict", "first_row"),
    [
        (Conflict.ARRIVAL, ("1", "Ines", 26, 500.0, 11)),
        (Conflict.ORDERING, ("1", "Ines", 42, 500.0, None)),
    ],
)
def test_load_upsert_delete_and_evolve_schema(
    spark, create, batch, conflict, first_row
):
    table = create(conflict=conflict)
    table.register("lifecycle.staff")
    salary_schema = f"{NARROW_SCHEMA}, salary double"
    salary_rows = [
        ("1", "Ines", 42, 500.0),
        ("5", "Ezra", 40, 600.0),
        ("6", "Kai", 60, 100.0),
    ]
    table.upsert(batch(*salary_rows, schema=salary_schema), at=MARCH_2 + DAY)
    table.delete(
        batch(("6",), ("9",), (None,), schema="id string"), at=MARCH_2 + 2 * DAY
    )
    pincode_rows = [("1", "Ines", 26, 500.0, 11), ("4", "Dov", 40, 600.0, 12)]
    drift = evolve_table(
        table,
        batch(*pincode_rows, schema=f"{salary_schema}, pincode int"),
        MARCH_2 + 3 * DAY,
    )

    assert drift == [("pincode", "added", None, "int")]
    assert read_table_rows(table) == [
        first_row,
        ("2", "Olaf", 30, None, None),
        ("3", "Uma", 35, None, None),
        ("4", "Dov", 40, 600.0, 12),
        ("5", "Ezra", 40, 600.0, None),
    ]
    assert sorted(plain_rows(spark.table("lifecycle.staff"))) == sorted(
        plain_rows(table.read())
    )
    march_3_df = rows_committed_on(spark, "lifecycle.staff", "2025-03-03")
    march_3_ids = {row.id for row in march_3_df.collect()}
    assert march_3_ids == ({"5"} if conflict is Conflict.ARRIVAL else {"1", "5"})
    march_3_version = table.version_at(utc(2025, 3, 3, 23))
    assert [row[0] for row in read_table_rows(table, march_3_version)] == [
        "1",
        "2",
        "3",
        "5",
        "6",
    ]
    assert read_table_rows(table, 1)[0] == ("1", "Ines", 25)


def test_commit_counts_written_and_rejected_rows(create, batch):
    table = create()
    commit = table.bulk_insert(batch(("", "a", 1), ("", "a", 1), (None, "b", 2)))
    assert (commit.written_rows, commit.rejected_rows) == (2, 1)
    commit = table.delete(batch((None,), (None,), schema="id string"))
    assert (commit.written_rows, commit.rejected_rows) == (0, 2)


def test_commit_completes_when_observation_times_out(create, monkeypatch):
    monkeypatch.setattr(writing, "OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    (commit,) = create().state.commits
    assert (commit.written_rows, commit.rejected_rows) == (3, None)


def test_overwrite_replaces_rows_and_schema_but_preserves_history(create, batch):
    table = create()
    table.overwrite(batch(("7", 1), schema="id string, age int"))
    assert read_table_rows(table) == [("7", 1)]
    assert len(read_table_rows(table, 1)) == 3


def test_failed_write_leaves_table_unchanged(create, batch):
    table = create()
    rows_before = read_table_rows(table)
    failing_df = batch(("1", "a", 1), ("8", "b", 0)).withColumn(
        "extra", expr("1 DIV age")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert (table.version, read_table_rows(table)) == (1, rows_before)


def test_audit_runs_before_publish_and_can_reject_commit(create, batch):
    table = create()

    def reject_mass_delete(snapshot):
        assert len(read_table_rows(table)) == 3
        if snapshot.rows().count() < 2:
            raise PermissionError

    table.audit = reject_mass_delete
    with pytest.raises(PermissionError):
        table.delete(table.read())
    assert len(read_table_rows(table)) == 3


def test_second_concurrent_commit_fails(spark, create, batch):
    table = create()
    table.audit = lambda _: KeyedTable(spark, table.path).upsert(
        batch(("1", "faster", 1))
    )
    with pytest.raises(FileExistsError):
        table.upsert(batch(("1", "slower", 2)))
    assert read_table_rows(table)[0] == ("1", "faster", 1)


def test_writes_with_same_progress_are_idempotent(create, batch):
    table, df = create(), batch(("9", "new", 1))
    assert table.insert(df, progress=Progress("job", 0))
    assert (
        KeyedTable(table.spark, table.path).insert(df, progress=Progress("job", 0))
        is None
    )
    assert table.insert(df.limit(0), progress=Progress("job", 1)) is None
    assert table.insert(df, progress=Progress("other job", 0))
    assert (table.version, len(read_table_rows(table))) == (3, 5)


def test_confirm_detects_missing_rows(create, batch):
    table = create()
    commit = table.upsert(batch(("9", "new", 1)))
    assert table.confirm(commit) == commit
    with pytest.raises(RuntimeError):
        table.confirm(replace(commit, written_rows=2))


def test_alter_is_metadata_only_and_readded_column_has_no_old_values(create, batch):
    table = create()
    files_before = list_data_files(table)
    table.alter(widen={"age": LongType()}, drop=["name"])
    assert list_data_files(table) == files_before
    table.upsert(batch(("2", 2**40, 7), schema="id string, age bigint, name int"))
    table.alter(rename={"name": "desk"})
    assert read_table_rows(table) == [("1", 25, None), ("2", 2**40, 7), ("3", 35, None)]
    assert table.read(1).dtypes[:3] == [
        ("id", "string"),
        ("name", "string"),
        ("age", "int"),
    ]
    assert read_table_rows(table, 1)[1] == ("2", "Olaf", 30)


@pytest.mark.parametrize(
    "change",
    [
        {"widen": {"age": ShortType()}},
        {"widen": {"age": FloatType()}},
        {"widen": {"name": LongType()}},
        {"rename": {"name": "AGE"}},
        {"rename": {"name": "_op"}},
        {"rename": {"id": "key"}},
        {"drop": ["missing"]},
    ],
)
def test_alter_rejects_invalid_schema_changes(spark, tmp_path, change):
    table = KeyedTable.create(
        spark, str(tmp_path), SPEC, StructType.fromDDL(NARROW_SCHEMA)
    )
    with pytest.raises(SchemaError):
        table.alter(**change)


def test_nested_schema_evolution_distinguishes_null_from_empty(spark, tmp_path, batch):
    def build_schema(fields: str) -> str:
        struct = f"struct<{fields}>"
        return f"id int, one {struct}, listed array<{struct}>, mapped map<string, {struct}>"

    table = KeyedTable.create(spark, str(tmp_path), TableSpec(keys=("id",)))
    rows = [
        (1, None, None, None),
        (2, (None,), [], []),
        (3, (1,), [None, (2,)], [("k", (3,))]),
    ]
    table.overwrite(batch(*rows, schema=build_schema("a: int")))
    table.upsert(
        batch(
            (4, (True, 2**40), None, None), schema=build_schema("b: boolean, a: bigint")
        )
    )
    assert read_table_rows(table) == [
        (1, None, None, None),
        (2, {"a": None, "b": None}, [], []),
        (
            3,
            {"a": 1, "b": None},
            [None, {"a": 2, "b": None}],
            [("k", {"a": 3, "b": None})],
        ),
        (4, {"a": 2**40, "b": True}, None, None),
    ]
    assert read_table_rows(table, 1)[2] == (
        3,
        {"a": 1},
        [None, {"a": 2}],
        [("k", {"a": 3})],
    )


def test_unknown_tables_unknown_versions_and_spec_mismatches_raise(
    spark, create, tmp_path
):
    table = create()
    with pytest.raises(VersionError):
        table.read(2)
    with pytest.raises(VersionError):
        table.version_at(MARCH_2 - DAY)
    with pytest.raises(ValueError):
        KeyedTable.create(spark, table.path, TableSpec(keys=("name",)))
    with pytest.raises(SchemaError):
        KeyedTable.create(spark, str(tmp_path / "typo"), SPEC).upsert(
            table.read().drop("age")
        )
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path / "nowhere")).read()


def test_merge_on_write_rewrites_only_affected_partitions(create, batch):
    table = create(partition_by=("age",), merge=Merge.ON_WRITE)

    def list_active_files() -> set[Path]:
        base_df = table.snapshot().base_scan()
        return {
            Path(path) for (path,) in base_df.select("_metadata.file_path").collect()
        }

    files_before = list_active_files()
    table.upsert(batch(("1", "Ines", 30)))
    assert sorted(file.parent.name for file in list_active_files()) == [
        "age=30",
        "age=35",
    ]
    assert [file.parent.name for file in list_active_files() & files_before] == [
        "age=35"
    ]


def test_empty_string_partition_value_is_rejected(create, batch):
    with pytest.raises(Exception, match="holds empty text"):
        create(partition_by=("name",)).upsert(batch(("1", "", 1)))


@pytest.mark.parametrize("conflict", Conflict)
def test_small_change_set_is_broadcast_to_avoid_shuffling_base(create, batch, conflict):
    table = create(conflict=conflict)
    table.upsert(batch(("1", "Ines", 26)))
    plan = get_physical_plan(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("conflict", Conflict)
def test_unmodified_duplicate_keys_are_not_deduplicated(spark, create, batch, conflict):
    table = create(conflict=conflict)
    table.register("repeats")
    table.insert(batch(("1", "again", 20)))
    table.upsert(batch(("2", "changed", 31)))
    expected = [
        ("1", "Ines", 25),
        ("1", "again", 20),
        ("2", "changed", 31),
        ("3", "Uma", 35),
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert read_table_rows(table) == expected
        assert (
            sorted(plain_rows(spark.table("repeats").select("id", "name", "age")))
            == expected
        )
        upkeep.compact(table)
    assert read_table_rows(table) == expected


@pytest.mark.parametrize("conflict", Conflict)
def test_keys_of_different_type_match_rows_and_partitions(
    spark, tmp_path, batch, conflict
):
    spec = TableSpec(
        ("id",), ("age",), conflict=conflict, key_partitions=hash_buckets(["id"], 8)
    )
    table = KeyedTable.create(spark, str(tmp_path), spec)
    table.bulk_insert(spark.range(20).selectExpr("id", "1 AS age"))
    table.upsert(batch((9, 2), schema="id int, age int"))
    string_keys_df = batch(("9",), ("10",), ("ten",), (None,), schema="id string")
    assert sorted(plain_rows(table.lookup(string_keys_df).select("id", "age"))) == [
        (9, 2),
        (10, 1),
    ]
    double_keys_df = batch((3.0,), (4.5,), schema="id double")
    assert plain_rows(table.lookup(double_keys_df).select("id")) == [(3,)]
    assert table.lookup(string_keys_df.limit(0)).isEmpty()
    table.delete(string_keys_df)
    upkeep.compact(table)
    assert {row[0] for row in read_table_rows(table)} == set(range(20)) - {9, 10}
    with pytest.raises(SchemaError):
        table.alter(widen={"id": DecimalType(30, 0)})


@pytest.mark.parametrize("conflict", Conflict)
def test_change_feed_omits_deletes_of_absent_keys(create, batch, conflict):
    table = create(conflict=conflict)
    table.delete(batch(("1",), ("never",), schema="id string"))
    table.delete(batch(("1",), ("2",), schema="id string"))
    table.upsert(
        batch(("unknown", 99, "delete"), schema="id string, age int, _op string")
    )
    feed_df = (
        table.history()
        .incremental(1, table.version)
        .select("id", "_version_no", "deleted")
    )
    assert sorted(plain_rows(feed_df)) == [("1", 2, True), ("2", 3, True)]


def test_commit_registers_only_written_partitions(spark, create, batch, monkeypatch):
    table = create(partition_by=("name",))
    table.register("by_name")
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    KeyedTable(spark, table.path).upsert(batch(("8", "a/b 100%='é", 1), ("9", None, 1)))
    assert sum(sql.count("PARTITION (") for sql in statements) == 2
    assert not any("REPAIR" in sql for sql in statements)
    catalog_rows = plain_rows(spark.table("by_name").select("id", "name", "age"))
    assert (
        sorted(catalog_rows, key=repr) == read_table_rows(table)
        and len(catalog_rows) == 5
    )


def test_commit_date_is_pushed_down_and_parameters_prevent_sql_injection(spark, create):
    table = create()
    table.register("pushdown")
    plan = get_physical_plan(rows_committed_on(spark, "pushdown", "2025-03-02"))
    assert "StringStartsWith(_commit_time,20250302)" in plan
    march_2_df = (
        KeyedTable(spark, table.path).history().state_of_keys_written_on("2025-03-02")
    )
    assert "GreaterThanOrEqual(_version_no,1)" in get_physical_plan(march_2_df)
    query = "SELECT * FROM pushdown WHERE name = :name"
    assert run_sql(spark, query, {"name": "' OR ''='"}).isEmpty()


@pytest.mark.parametrize(
    "row",
    [("1", "a"), (1, "a", 1), *(("1", "a", age) for age in ("1", 1.5, True, 2**31))],
)
def test_apply_corrections_rejects_schema_mismatch(spark, tmp_path, row):
    table = KeyedTable.create(
        spark, str(tmp_path), SPEC, StructType.fromDDL(NARROW_SCHEMA)
    )
    with pytest.raises(ValueError):
        apply_corrections(table, [("2", "fits", 2), row], [("3",)])
    assert not table.state.commits


def test_recover_deleted_preserves_later_writes(create, batch):
    table = create()
    table.delete(table.read(), at=MARCH_2 + DAY)
    table.upsert(batch(("2", "back", 1)), at=MARCH_2 + 2 * DAY)
    assert recover_deleted(table, "2025-03-03").count() == 2
    assert read_table_rows(table) == [
        ("1", "Ines", 25),
        ("2", "back", 1),
        ("3", "Uma", 35),
    ]

"""Tests for consistency between a history's snapshots, incremental reads and diffs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows, get_physical_plan, plain_rows
from tidetable import History, TableSpec
from tidetable.jobs.tables import delete_and_report
from tidetable.operators.history import MIN_VERSION, LATEST, VersionError
from tidetable.plans.dataset import MEMBER_VALUES, Dataset
from tidetable.sources.literal import create_dataframe
from tidetable.table.importing import import_history

VERSION_RANGES = [(MIN_VERSION, 3), (3, 3), (10, 11), (5, 30), (30, LATEST)]


@pytest.fixture
def members(spark, untidy_dir) -> History:
    return Dataset(spark, untidy_dir).members()


def state(history: History, version: int) -> dict[str, tuple]:
    return {
        row[0]: row
        for row in plain_rows(history.state(version).select("id", *MEMBER_VALUES))
    }


@pytest.mark.parametrize(("begin", "end"), VERSION_RANGES)
def test_applying_incremental_changes_or_diff_reproduces_end_snapshot(
    members, begin, end
):
    incremental_df = members.incremental(begin, end).select(
        "deleted", "id", *MEMBER_VALUES
    )
    diff_df = members.diff(begin, end).selectExpr(
        "change_kind = 'deleted'", "id", *(f"new_{name}" for name in MEMBER_VALUES)
    )
    before = state(members, begin)
    after = state(members, end)
    for changes in map(plain_rows, (incremental_df, diff_df)):
        rows = before | {
            change[1]: None if change[0] else change[1:] for change in changes
        }
        assert_same_rows(filter(None, rows.values()), after.values())


def test_version_filters_are_pushed_down(members):
    plan = get_physical_plan(members.incremental(5, 30))
    assert (
        "GreaterThan(version_no,5)" in plan and "LessThanOrEqual(version_no,30)" in plan
    )


def test_first_rows_skips_many_leading_deleted_keys(spark):
    log_df = spark.range(5000).selectExpr(
        "id", "1L AS _version_no", "IF(id < 4000, 'delete', 'insert') AS _op"
    )
    commits_df = spark.range(1).selectExpr(
        "1L AS _version_no", "'20250301000000000' AS _commit_time"
    )
    first_rows_df = History(log_df, commits_df, ("id",)).first_rows(2)
    assert plain_rows(first_rows_df.select("id")) == [(4000,), (4001,)]


def test_imported_history_preserves_versions_after_delete_and_restore(
    spark, members, tmp_path
):
    def read_rows(version: int | None = None) -> list[tuple]:
        return plain_rows(table.read(version).select("id", *MEMBER_VALUES))

    spec = TableSpec(keys=("id",), partition_by=("pincode",))
    table = import_history(members, str(tmp_path), spec, horizon=3)
    latest_rows = state(members, LATEST)
    imported_version = table.version
    deleted_id = min(latest_rows)
    report_df = delete_and_report(
        table, create_dataframe(spark, [(deleted_id,), ("nobody",)], "id string")
    )
    outcomes = dict(plain_rows(report_df.select("id", "outcome")))
    assert outcomes == {deleted_id: "deleted", "nobody": "not_found"}
    assert_same_rows(
        read_rows(), [row for row in latest_rows.values() if row[0] != deleted_id]
    )

    table.restore(10)
    assert_same_rows(read_rows(), state(members, 10).values())
    assert_same_rows(read_rows(imported_version), latest_rows.values())
    for expired_or_uncommitted_version in (2, 11):
        with pytest.raises(VersionError):
            table.read(expired_or_uncommitted_version)


def test_reading_expired_version_raises(members):
    retained_history = replace(members, horizon=10)
    for read in (
        retained_history.state,
        lambda begin: retained_history.incremental(begin, 20),
    ):
        with pytest.raises(VersionError):
            read(9)

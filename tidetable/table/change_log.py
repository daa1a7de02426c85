"""Read a stored table's data folders as a change log."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, size, struct

from tidetable.operators.history import MIN_VERSION, History, VersionError
from tidetable.operators.merge import (
    COMMIT_TIME,
    DELETE,
    IS_NOT_DELETED,
    OP,
    VERSION,
    delete_by_key,
    filter_by_keys,
    add_commit_metadata,
)
from tidetable.sources.literal import create_dataframe
from tidetable.table.files import from_file_columns
from tidetable.table.snapshot import Snapshot
from tidetable.table.spec import Conflict
from tidetable.table.state import Base, TableState

_COMMITS_SCHEMA = f"""
    {VERSION} bigint, {COMMIT_TIME} string, operation string,
    batch_rows bigint, rejected_rows bigint, written_rows bigint,
    table_columns array<struct<col_name: string, col_type: string>>"""


def read_stored_rows_after(snapshot: Snapshot, version: int) -> DataFrame:
    """Read the rows and tombstones stored by commits after ``version``, up to the snapshot."""
    state = snapshot.state
    if version < state.horizon:
        raise VersionError(f"the changes up to version {state.horizon} have expired")
    loaded_bases = _get_loaded_bases(snapshot, version)
    if not loaded_bases:
        return snapshot.changes_after(version)
    return _read_loaded_rows(snapshot, loaded_bases).unionByName(
        snapshot.changes_after(version)
    )


def read_changes_after(snapshot: Snapshot, version: int) -> DataFrame:
    """Return ``read_stored_rows_after`` plus tombstones for keys removed by table overwrites."""
    state = snapshot.state
    keys = snapshot.state.spec.keys
    commit_times = {commit.version: commit.commit_time for commit in state.commits}
    changes_df = read_stored_rows_after(snapshot, version)
    for base in _get_loaded_bases(snapshot, version):
        if keys and base.replaces is None and base.version > state.commits[0].version:
            previous_keys = (
                replace(snapshot, version=base.version - 1).rows().select(*keys)
            )
            deleted_keys = delete_by_key(
                previous_keys, _read_loaded_rows(snapshot, [base]), keys
            ).distinct()
            tombstones = add_commit_metadata(
                deleted_keys, base.version, commit_times[base.version]
            )
            changes_df = changes_df.unionByName(
                tombstones.withColumn(OP, lit(DELETE)), True
            )
    return changes_df


def build_history(snapshot: Snapshot) -> History:
    """Build a history of the changes applied in each retained version, in the snapshot's schema."""
    state = snapshot.state
    log = read_changes_after(snapshot, state.horizon)
    if state.horizon != MIN_VERSION:
        log = replace(snapshot, version=state.horizon).entries().unionByName(log)
    if state.spec.conflict is Conflict.ORDERING:
        log = _drop_stale_rows(log, state)
    log = _drop_noop_deletes(log, state)
    commits = [
        (
            *astuple(commit),
            [
                (f.name, f.dataType.simpleString())
                for f in state.columns_at(commit.version).schema
            ],
        )
        for commit in state.commits
        if commit.version <= snapshot.version
    ]
    commits_df = create_dataframe(snapshot.files.spark, commits, _COMMITS_SCHEMA)
    return History(log, commits_df, state.spec.keys, state.horizon)


def _get_loaded_bases(snapshot: Snapshot, after: int) -> list[Base]:
    bases = snapshot.state.bases
    return [
        base
        for base in bases
        if base.loaded and after < base.version <= snapshot.version
    ]


def _read_loaded_rows(snapshot: Snapshot, loaded_bases: list[Base]) -> DataFrame:
    scan_df = snapshot.files.scan(
        snapshot.state, [base.folder for base in loaded_bases]
    )
    return from_file_columns(scan_df, snapshot.columns)


def _drop_stale_rows(log: DataFrame, state: TableState) -> DataFrame:
    """Drop rows that rank below an earlier row with the same key. Overwrites reset the ranking."""
    overwrite_versions = [
        base.version for base in state.bases if base.loaded and base.replaces is None
    ]
    epoch = size(
        F.filter(
            lit(overwrite_versions).cast("array<long>"), lambda v: v <= col(VERSION)
        )
    )
    window = (
        Window.partitionBy(*state.spec.keys, epoch)
        .orderBy(VERSION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank = struct(*state.spec.order_by)
    return (
        log.withColumn("_won", rank == F.max(rank).over(window))
        .filter("_won")
        .drop("_won")
    )


def _drop_noop_deletes(log: DataFrame, state: TableState) -> DataFrame:
    """Drop tombstones for keys that weren't live, which deletes write to avoid a key lookup.

    Only the versions of deleted keys are sorted. Imported history is left unchanged.
    """
    native_versions = [
        commit.version for commit in state.commits if commit.written_rows is not None
    ]
    if not (
        native_versions
        and state.change_sets_between(native_versions[0] - 1, state.version)
    ):
        return log
    keys = state.spec.keys
    is_tombstone = ~expr(IS_NOT_DELETED) & (col(VERSION) >= native_versions[0])
    tombstones = log.filter(is_tombstone)
    was_live = lag(expr(IS_NOT_DELETED)).over(
        Window.partitionBy(*keys).orderBy(VERSION)
    )
    versions_df = filter_by_keys(
        log.select(*keys, VERSION, OP), tombstones, keys
    ).distinct()
    effective_df = versions_df.withColumn("_was_live", was_live).filter("_was_live")
    return log.filter(~is_tombstone).unionByName(
        tombstones.join(effective_df, [*keys, VERSION], "left_semi")
    )

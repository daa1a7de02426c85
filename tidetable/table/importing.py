"""Import an external history into a new table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import col, concat, lit, when

from tidetable.operators.history import MIN_VERSION, History
from tidetable.operators.merge import COMMIT_TIME, VERSION
from tidetable.sinks.partitioned import rebalance_partitions
from tidetable.table.files import WRITE
from tidetable.table.keyed_table import KeyedTable
from tidetable.table.spec import TableSpec
from tidetable.table.state import Base, ChangeSet, Commit, TableState


def import_history(
    history: History, path: str, spec: TableSpec, horizon: int = MIN_VERSION
) -> KeyedTable:
    """Copy a history into a new table, preserving its version numbers and commit times.

    Versions up to ``horizon`` are compacted into a base, and only the last of them stays readable.
    Later rows are copied as is, without a shuffle. Rows from uncommitted writes go to orphan
    folders, as they would after a crash, and their version numbers aren't reused.
    """
    schema = history.log.select(*history.keys, *history.values).schema
    table = KeyedTable.create(history.log.sparkSession, path, spec, schema)
    if table.state.commits:
        raise ValueError(f"the table at {path} already has a history")

    commit_rows = history.commits.select(VERSION, COMMIT_TIME, "operation").collect()
    commits = [Commit(*row) for row in sorted(commit_rows)]
    horizon = max(
        (c.version for c in commits if c.version <= horizon), default=MIN_VERSION
    )
    retained_commits = tuple(commit for commit in commits if commit.version >= horizon)
    state = replace(table.state, commits=retained_commits, horizon=horizon)
    if horizon != MIN_VERSION:
        base_df = rebalance_partitions(history.state(horizon), spec.partition_by)
        state = state.with_base(
            Base(horizon, *table.files.write(base_df, state, horizon))
        )
    state = _copy_later_rows(history, table, state)

    used_versions = [
        *(commit.version for commit in commits),
        *table.files.versions_by_folder().values(),
    ]
    table.publish(replace(state, next_version=max(used_versions, default=0) + 1))
    return table


def _copy_later_rows(
    history: History, table: KeyedTable, state: TableState
) -> TableState:
    """Copy the rows after the horizon in a single pass over the log.

    Committed rows share one folder, and each uncommitted write gets its own.
    """
    committed_folder = table.files.new_folder(state.version)
    unique_suffix = committed_folder.removeprefix(str(state.version))
    uncommitted_folder = concat(col(VERSION).cast("string"), lit(unique_suffix))
    folder = when(col(COMMIT_TIME).isNull(), uncommitted_folder).otherwise(
        committed_folder
    )
    (
        history.log.drop(COMMIT_TIME)
        .filter(col(VERSION) > state.horizon)
        .join(history.commits.select(VERSION, COMMIT_TIME), VERSION, "left")
        .withColumn(WRITE, folder)
        # Clustering by version lets version-range reads skip row groups.
        .sortWithinPartitions(WRITE, *state.spec.partition_by, VERSION)
        .write.partitionBy(WRITE, *state.spec.partition_by)
        .parquet(table.files.root.path, mode="append")
    )
    size = table.files.size_of(committed_folder)
    if not size:
        return state
    first_version = min(
        commit.version for commit in state.commits if commit.version > state.horizon
    )
    return replace(
        state,
        change_sets=(ChangeSet(first_version, state.version, committed_folder, size),),
    )

"""Table maintenance jobs: compaction, clustering, file sizing, retention and cleanup.

Each rewrite goes to new folders and is published atomically, so a reader sees either the old files
or the new, never both, and a failed job leaves the table unchanged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, map_from_arrays

from tidetable.operators.merge import (
    IS_NOT_DELETED,
    VERSION,
    delete_by_key,
    filter_by_keys,
)
from tidetable.session import get_shuffle_partitions
from tidetable.sources.literal import create_dataframe
from tidetable.table.compaction import (
    fold,
    get_compacted_entries,
    write_base,
    write_full_base,
)
from tidetable.table.files import WRITE, from_file_columns, partition_label_expr
from tidetable.table.keyed_table import KeyedTable
from tidetable.table.keys import cast_keys
from tidetable.table.snapshot import Snapshot
from tidetable.table.state import Base, ChangeSet, TableState

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_CLUSTER_FILES = 4


def compact(table: KeyedTable, up_to: int | None = None) -> None:
    """Compact changes through ``up_to`` (default: all) into the base. Later ones stay pending."""
    table.publish(fold(table.snapshot(up_to)))


def purge_tombstones(table: KeyedTable, purge_condition: Column) -> None:
    """Compact the table and drop the tombstones that match ``purge_condition``.

    A tombstone is safe to purge once no older change for its key can still arrive. Purging it
    sooner would let a late-arriving change restore the deleted row.
    """
    snapshot = table.snapshot()
    keep_filter = expr(IS_NOT_DELETED) | ~purge_condition.eqNullSafe(True)
    table.publish(
        write_full_base(snapshot, get_compacted_entries(snapshot).filter(keep_filter))
    )


def cluster(
    table: KeyedTable, columns: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite the table sorted by ``columns``, so filters on them skip files and row groups.

    The record key breaks ties, which lets a skewed value span several files and tasks.
    """
    snapshot = table.snapshot()
    state, spec = snapshot.state, snapshot.state.spec
    total_bytes = sum(entry.size for entry in state.parts_at(state.version))
    num_files = max(MIN_CLUSTER_FILES, math.ceil(total_bytes / file_bytes))
    sort_cols = list(dict.fromkeys([*spec.partition_by, *columns, *spec.keys]))
    df = (
        get_compacted_entries(snapshot)
        .repartitionByRange(num_files, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    table.publish(write_base(snapshot, df))


def resize_files(table: KeyedTable, rows_per_file: int) -> None:
    """Rewrite only the base partitions that have too many files or oversized files.

    Each partition's rows are spread evenly over as few files as ``rows_per_file`` allows. They are
    assigned round-robin by file position, so neither hot keys nor duplicate rows cause skew.
    """
    state = table.state
    partition_by = table.spec.partition_by
    if not state.bases:
        return
    snapshot = Snapshot.at(table.files, state, state.base_version(state.version))
    base_df = snapshot.base_scan().selectExpr(
        "*",
        f"{partition_label_expr(partition_by)} AS _partition",
        "_metadata.file_path AS _file",
        "hash(_metadata.file_path) + _metadata.row_index AS _turn",
    )
    resize_plan = (
        base_df.groupBy("_partition", "_file")
        .agg(count("*").alias("rows"))
        .groupBy("_partition")
        .agg(
            ceil(F.sum("rows") / rows_per_file).alias("needed"),
            count("*").alias("files"),
            F.max("rows").alias("largest"),
        )
        .filter(f"files > needed OR largest > {rows_per_file:d}")
        .collect()
    )
    if not resize_plan:
        return
    labels = [row["_partition"] for row in resize_plan]
    file_counts = [row["needed"] for row in resize_plan]
    # One row per partition folder: its target file count and the index of its first file.
    allocation_df = create_dataframe(
        table.spark,
        zip(labels, file_counts, accumulate(file_counts, initial=0)),
        "_partition string, _files bigint, _first_file bigint",
    )
    num_tasks = min(
        sum(file_counts), max(get_shuffle_partitions(table.spark), *file_counts)
    )
    repartitioned_df = base_df.join(allocation_df, "_partition").repartitionById(
        num_tasks, expr(f"int(pmod(_first_file + pmod(_turn, _files), {num_tasks}))")
    )
    output_df = from_file_columns(repartitioned_df, snapshot.columns)
    replaces = sorted(labels) if partition_by else None
    table.publish(
        write_base(snapshot, output_df, replaces, maxRecordsPerFile=rows_per_file)
    )


def expire_history(table: KeyedTable, horizon: int) -> list[str]:
    """Expire the versions before ``horizon``; reads of that version and later are unaffected.

    Returns the folder paths that the table owner must delete, as ``clean`` does.
    """
    horizon = max(horizon, table.state.horizon)
    snapshot = table.snapshot(horizon)
    state = snapshot.state
    if state.pending_at(horizon) or any(
        replaced for _, replaced in state.bases_at(horizon)
    ):
        state = write_full_base(snapshot, get_compacted_entries(snapshot))
    state = state.from_version(horizon)
    if overlapping := [
        entry.folder for entry in state.change_sets if entry.first <= horizon
    ]:
        retained_df = table.files.scan(state, overlapping).filter(
            col(VERSION) > horizon
        )
        state = _rewrite_folders(table, state, overlapping, retained_df)
    table.publish(state)
    return clean(table)


def erase_keys(table: KeyedTable, keys_df: DataFrame) -> list[str]:
    """Hard-delete the given keys from all versions, rewriting only folders that contain them.

    Folders from uncommitted writes are filtered too; their other rows are kept and stay invisible.
    Returns the folders that still contain an erased key because this table instance didn't write
    them. They are unreferenced, but erasure is complete only once the table owner deletes them.
    """
    state, files = table.state, table.files
    key_cols = state.spec.keys
    erase_keys_df = cast_keys(keys_df, state.spec, table.schema)
    versions = files.versions_by_folder()
    superseded = files.superseded()
    matched_df = filter_by_keys(files.scan(state, versions), erase_keys_df, key_cols)
    affected_folders = [
        row[WRITE] for row in matched_df.select(WRITE).distinct().collect()
    ]
    uncommitted = {
        name for name in affected_folders if versions[name] > state.horizon
    } - superseded
    if folders_to_rewrite := sorted(
        uncommitted | state.folders.intersection(affected_folders)
    ):
        retained_df = delete_by_key(
            files.scan(state, folders_to_rewrite), erase_keys_df, key_cols
        )
        table.publish(_rewrite_folders(table, state, folders_to_rewrite, retained_df))
    return _remove_folders(table, affected_folders)


def clean(table: KeyedTable) -> list[str]:
    """Remove orphan folders left by failed writes or superseded by maintenance jobs.

    Folders with a version above the latest commit are skipped, as their writes may be in progress.
    Only folders written through this table instance are removed. The other paths are logged
    and returned for the table owner to delete.
    """
    state = table.state
    versions = table.files.versions_by_folder()
    candidates = {
        folder for folder, version in versions.items() if version <= state.version
    }
    return _remove_folders(table, candidates - state.folders)


def read_all_stored_rows(table: KeyedTable) -> DataFrame:
    """Return every row in the table's data files, including rows not visible to readers."""
    snapshot = table.snapshot()
    raw_df = table.files.scan(snapshot.state, table.files.versions_by_folder())
    return from_file_columns(raw_df, snapshot.columns)


def _remove_folders(table: KeyedTable, folders: Iterable[str]) -> list[str]:
    files = table.files
    skipped_paths = [
        files.path_of(folder)
        for folder in sorted(folders)
        if not files.remove_if_own(folder)
    ]
    for path in skipped_paths:
        logger.warning("no version needs %s, but another run wrote it; delete it", path)
    return skipped_paths


def _rewrite_folders(
    table: KeyedTable, state: TableState, folders: Sequence[str], retained_df: DataFrame
) -> TableState:
    """Write ``retained_df`` to one replacement folder per source folder, in a single Spark job."""
    files = table.files
    new_folders = {folder: files.new_successor(folder) for folder in folders}
    folder_expr = map_from_arrays(lit([*new_folders]), lit([*new_folders.values()]))[
        col(WRITE)
    ]
    writer = retained_df.withColumn(WRITE, folder_expr).write.partitionBy(
        WRITE, *state.spec.partition_by
    )
    writer.parquet(files.root.path, mode="append")

    def relocate(entry: Base | ChangeSet) -> Base | ChangeSet:
        if entry.folder not in new_folders:
            return entry
        folder = new_folders[entry.folder]
        files.ensure(folder)
        return replace(entry, folder=folder, size=files.size_of(folder))

    return replace(
        state,
        bases=(*map(relocate, state.bases),),
        change_sets=(*map(relocate, state.change_sets),),
    )

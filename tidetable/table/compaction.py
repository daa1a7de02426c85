"""Compact pending changes into the base files, and decide when compaction is due.

Each step writes a new folder and returns a state that references it. The caller must publish it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidetable.operators.merge import IS_NOT_DELETED
from tidetable.sinks.partitioned import rebalance_partitions
from tidetable.table.files import partition_label_expr
from tidetable.table.snapshot import Snapshot
from tidetable.table.spec import Conflict, Merge, TableSpec
from tidetable.table.state import Base, TableState

# Defer compaction until the changes reach this fraction of the base size. This caps write
# amplification at 5x, regardless of table size.
FOLD_AT_SHARE = 0.25
FOLD_MIN_COMMITS = 8
# Upper bound on the pending folders a read has to open, however small they are.
FOLD_MAX_COMMITS = 1_000


def compact_if_due(snapshot: Snapshot) -> TableState:
    """Compact the pending changes if the table's ``merge`` setting requires it."""
    state = snapshot.state
    pending = state.pending_at(snapshot.version)
    base_size = sum(base.size for base, _ in state.bases_at(snapshot.version))
    has_enough_commits = len(pending) >= FOLD_MIN_COMMITS or any(
        changes.first < changes.last for changes in pending
    )
    has_enough_bytes = (
        sum(changes.size for changes in pending) >= FOLD_AT_SHARE * base_size
    )
    is_due = {
        Merge.ON_WRITE: True,
        Merge.AUTOMATIC: has_enough_commits
        and has_enough_bytes
        or len(pending) >= FOLD_MAX_COMMITS,
        Merge.ON_READ: False,
    }
    return fold(snapshot) if is_due[state.spec.merge] else state


def fold(snapshot: Snapshot) -> TableState:
    """Compact the pending changes into the base, rewriting only the affected partitions."""
    state, spec = snapshot.state, snapshot.state.spec
    if not state.pending_at(snapshot.version):
        return state
    if not (spec.partition_by and state.bases_at(snapshot.version)):
        return write_full_base(snapshot, get_compacted_entries(snapshot))

    base_df = snapshot.base()
    pending_df = snapshot.pending()
    label = expr(partition_label_expr(spec.partition_by))
    if {*spec.partition_by} <= {*spec.keys, *spec.key_partitions}:
        labels_df = pending_df.select(label)
    else:
        existing_df = snapshot.with_keys(base_df, pending_df)
        incoming_df = _drop_unneeded_tombstones(pending_df, spec)
        labels_df = existing_df.select(label).union(incoming_df.select(label))
    affected_partitions = [row[0] for row in labels_df.distinct().collect()]
    merged_df = _drop_unneeded_tombstones(
        snapshot.merge(base_df.filter(label.isin(affected_partitions)), pending_df),
        spec,
    )
    return write_base(
        snapshot,
        rebalance_partitions(merged_df, spec.partition_by),
        sorted(affected_partitions),
    )


def get_compacted_entries(snapshot: Snapshot) -> DataFrame:
    """Return the rows and tombstones that a new base needs to represent the snapshot."""
    return _drop_unneeded_tombstones(snapshot.entries(), snapshot.state.spec)


def write_base(
    snapshot: Snapshot,
    rows: DataFrame,
    replaced_partitions: list[str] | None = None,
    **options: int,
) -> TableState:
    """Write rows as the snapshot's new base, or replace only ``replaced_partitions`` if given."""
    folder, size = snapshot.files.write(
        rows, snapshot.state, snapshot.version, **options
    )
    return snapshot.state.with_base(
        Base(snapshot.version, folder, size, replaced_partitions)
    )


def write_full_base(snapshot: Snapshot, rows: DataFrame) -> TableState:
    """Rebalance rows by partition and write them as the snapshot's entire new base."""
    return write_base(
        snapshot, rebalance_partitions(rows, snapshot.state.spec.partition_by)
    )


def _drop_unneeded_tombstones(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop tombstones unless the conflict rule needs them to reject late-arriving changes."""
    return (
        entries
        if spec.conflict is Conflict.ORDERING
        else entries.filter(IS_NOT_DELETED)
    )

"""Table configuration, set when the table is created."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from tidetable.functions.sql_text import quote_identifiers

BUCKET = "_bucket"
DEFAULT_BUCKETS = 16


class Conflict(StrEnum):
    """How to resolve a conflict between an incoming row and a stored row with the same key."""

    ARRIVAL = "arrival"
    """Last write wins: the incoming row always replaces the stored row."""

    ORDERING = "ordering"
    """The incoming row wins unless it ranks lower by ``order_by``. Deletes leave a tombstone, so
    an older, late-arriving change cannot resurrect the row."""


class Merge(StrEnum):
    """When changes are merged into the table's base files."""

    ON_WRITE = "on_write"
    """Copy-on-write: every commit rewrites the affected partitions. Reads are plain scans."""

    AUTOMATIC = "automatic"
    """Compact once enough changes accumulate. Commit cost scales with the batch, not the table."""

    ON_READ = "on_read"
    """Merge-on-read: changes stay pending until a compaction is run."""


@dataclass(frozen=True)
class TableSpec:
    """A table's key, conflict rule and layout.

    ``order_by`` ranks rows with the same key. ``tiebreak`` lists batch columns, such as a row's
    position, that break ties within a batch; merge writes don't persist them. A table without
    ``keys`` supports only ``insert`` and ``bulk_insert``.

    ``key_partitions`` defines additional partition columns as SQL expressions over the key. Rows
    never move between these partitions, so lookups and merges can prune them by key.

    All versions are retained unless ``keep_versions`` is set, which expires older versions on
    commit. Only that setting and ``merge`` can be changed after the table is created.
    """

    keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    tiebreak: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    conflict: Conflict = Conflict.ARRIVAL
    merge: Merge = Merge.AUTOMATIC
    keep_versions: int | None = None
    key_partitions: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("keys", "order_by", "tiebreak", "partition_by"):
            columns = getattr(self, name)
            object.__setattr__(
                self, name, (columns,) if isinstance(columns, str) else (*columns,)
            )
        partition_by = dict.fromkeys([*self.partition_by, *self.key_partitions])
        object.__setattr__(self, "partition_by", (*partition_by,))
        object.__setattr__(self, "conflict", Conflict(self.conflict))
        object.__setattr__(self, "merge", Merge(self.merge))
        if self.conflict is Conflict.ORDERING and not self.order_by:
            raise ValueError("settling conflicts by ordering needs order_by")
        if self.keep_versions is not None and self.keep_versions < 2:
            raise ValueError(
                "keep at least two versions, so that a commit can be read back"
            )

    @property
    def columns(self) -> set[str]:
        """The key, ordering and partition columns that the table requires."""
        return {*self.keys, *self.order_by, *self.partition_by}

    @property
    def batch_order(self) -> tuple[str, ...]:
        """The ordering columns used to deduplicate a batch by key (highest wins)."""
        return (*self.order_by, *self.tiebreak)


def hash_buckets(
    keys: Sequence[str], num_buckets: int = DEFAULT_BUCKETS
) -> dict[str, str]:
    """Return key partitions that hash keys evenly into buckets. Aim for about 1 GB per bucket."""
    return {BUCKET: f"int(pmod(xxhash64({quote_identifiers(keys)}), {num_buckets:d}))"}

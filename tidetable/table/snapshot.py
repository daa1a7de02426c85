"""Read one version of a stored table by merging its base files with the pending changes."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidetable.functions.sql_text import identifier, literal
from tidetable.operators.merge import (
    IS_NOT_DELETED,
    SYSTEM_COLUMNS,
    VERSION,
    keep_latest,
    filter_by_keys,
    upsert,
    upsert_if_newer,
)
from tidetable.table.columns import SchemaVersion
from tidetable.table.files import (
    WRITE,
    TableFiles,
    from_file_columns,
    partition_label_expr,
)
from tidetable.table.keys import cast_keys, with_key_partitions
from tidetable.table.spec import Conflict
from tidetable.table.state import TableState


@dataclass(frozen=True)
class Snapshot:
    """The table as of ``version``, read with the ``columns`` schema. Isolated from later commits."""

    files: TableFiles
    state: TableState
    version: int
    columns: SchemaVersion

    @classmethod
    def at(cls, files: TableFiles, state: TableState, version: int) -> Snapshot:
        """Create a snapshot of ``version`` with the schema in effect at that version."""
        return cls(files, state, version, state.columns_at(version))

    @property
    def rank(self) -> list[str]:
        """The ordering columns that determine the latest entry per key (highest wins)."""
        spec = self.state.spec
        return (
            [*spec.order_by, VERSION]
            if spec.conflict is Conflict.ORDERING
            else [VERSION]
        )

    @property
    def base_filter(self) -> str:
        """The SQL predicate that selects base rows from a scan, using only partition columns."""
        folders_by_exclusion = defaultdict(list)
        for base, replaced_partitions in self.state.bases_at(self.version):
            folders_by_exclusion[", ".join(map(literal, replaced_partitions))].append(
                literal(base.folder)
            )
        label = partition_label_expr(self.state.spec.partition_by)
        conditions = [
            f"{WRITE} IN ({', '.join(folders)})"
            + (f" AND {label} NOT IN ({excluded})" if excluded else "")
            for excluded, folders in folders_by_exclusion.items()
        ]
        return " OR ".join(conditions) or "false"

    @property
    def pending_filter(self) -> str:
        """The SQL predicate that selects pending changes from a scan."""
        return self._changes_filter(self.state.base_version(self.version))

    def base_scan(self) -> DataFrame:
        """Read the base as a plain file scan with physical column names."""
        folders = [base.folder for base, _ in self.state.bases_at(self.version)]
        return self.files.scan(self.state, folders).filter(self.base_filter)

    def base(self) -> DataFrame:
        """Read the rows as of the last compaction. This is cheap but excludes pending changes."""
        return from_file_columns(self.base_scan(), self.columns)

    def pending(self) -> DataFrame:
        """Read the upserts and deletes committed since the last compaction."""
        return self.changes_after(self.state.base_version(self.version))

    def changes_after(self, version: int) -> DataFrame:
        """Read the upserts and deletes committed after ``version``, up to this snapshot."""
        change_sets = self.state.change_sets_between(version, self.version)
        scan_df = self.files.scan(
            self.state, [changes.folder for changes in change_sets]
        )
        return from_file_columns(
            scan_df.filter(self._changes_filter(version)), self.columns
        )

    def entries(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest entry per key, including tombstones, optionally filtered by key."""
        keys = self.state.spec.keys
        has_pending = bool(self.state.pending_at(self.version))
        if keys_df is not None:
            candidates_df = (
                self.base().unionByName(self.pending()) if has_pending else self.base()
            )
            matched_df = self.with_keys(candidates_df, keys_df)
            return (
                keep_latest(matched_df, keys, self.rank) if has_pending else matched_df
            )
        if not has_pending:
            return self.base()
        if not self.state.bases_at(self.version):
            return keep_latest(self.pending(), keys, self.rank)
        return self.merge(self.base(), self.pending())

    def rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the live rows, optionally filtered by key."""
        live_df = self.entries(keys_df).filter(IS_NOT_DELETED)
        return live_df.selectExpr(
            *map(identifier, self.columns.schema.names), *SYSTEM_COLUMNS
        )

    def merge(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Merge changes into base rows according to the table's conflict rule."""
        spec = self.state.spec
        merge_fn = upsert if spec.conflict is Conflict.ARRIVAL else upsert_if_newer
        return merge_fn(base_df, pending_df, spec.keys, self.rank)

    def with_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter stored rows to the given keys, pruning key partitions where possible."""
        spec = self.state.spec
        schema = self.columns.schema
        typed_keys_df = cast_keys(keys_df, spec, schema)
        if spec.key_partitions:
            label = expr(partition_label_expr([*spec.key_partitions]))
            labels = (
                with_key_partitions(typed_keys_df, spec, schema)
                .select(label)
                .distinct()
                .collect()
            )
            df = df.filter(label.isin([row[0] for row in labels]))
        return filter_by_keys(df, typed_keys_df, spec.keys)

    def _changes_filter(self, after: int) -> str:
        change_sets = self.state.change_sets_between(after, self.version)
        if not change_sets:
            return "false"
        folders = ", ".join(literal(changes.folder) for changes in change_sets)
        return f"{WRITE} IN ({folders}) AND {VERSION} BETWEEN {after + 1}L AND {self.version}L"

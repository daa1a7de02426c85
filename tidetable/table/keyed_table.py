"""A stored table with upserts, deletes, schema evolution and time travel."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import datetime
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StructType

from tidetable.filesystem import Folder
from tidetable.functions.times import commit_time
from tidetable.operators.evolution import SchemaError
from tidetable.operators.history import MIN_VERSION, History, VersionError, compare_rows
from tidetable.operators.merge import DELETE, OP, precombine
from tidetable.sources.literal import create_empty_dataframe
from tidetable.table.catalog import publish_view
from tidetable.table.change_log import (
    build_history,
    read_stored_rows_after,
    read_changes_after,
)
from tidetable.table.columns import ColumnAlteration
from tidetable.table.compaction import fold, compact_if_due
from tidetable.table.files import WRITE, TableFiles
from tidetable.table.keys import cast_keys, with_key_partitions
from tidetable.table.snapshot import Snapshot
from tidetable.table.spec import Conflict, TableSpec
from tidetable.table.state import Commit, Progress, TableState, load_state, save_state
from tidetable.table.writing import WriteMode, WriteRequest

logger = logging.getLogger(__name__)


class WriteOptions(TypedDict, total=False):
    """Options accepted by every write operation.

    ``at`` is the commit time (default: now) and ``version`` is the commit version (default: next).
    A write whose ``progress`` the table has already reached is skipped and returns ``None``,
    which makes retries idempotent. An empty write with ``progress`` is also skipped, so an idle
    stream doesn't accumulate empty commits.
    """

    at: datetime | None
    version: int | None
    progress: Progress | None


class KeyedTable:
    """A handle to the table at a path. Every write is a single atomic commit.

    Rows without a complete key are rejected and counted in the commit. A batch may add columns
    and nested fields, widen types, or omit columns, which are filled with nulls. Reads return
    the table's columns followed by ``_op``, ``_version_no`` and ``_commit_time``.

    ``audit`` is an optional write-audit-publish hook, called with each commit's snapshot after
    its rows are written and before they become visible. Raising an error aborts the commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.files = TableFiles(spark, path)
        self.audit: Callable[[Snapshot], None] | None = None
        self._records = Folder(spark, f"{path}/_commits")
        self._known: TableState | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        schema: StructType | None = None,
    ) -> KeyedTable:
        """Create an empty table, or open the existing one if it has the same key and layout.

        An existing table is updated with the spec's ``merge`` and ``keep_versions`` settings.
        """
        table = cls(spark, path)
        if not table.exists():
            if schema:
                schema = with_key_partitions(
                    create_empty_dataframe(spark, schema), spec, schema
                ).schema
            state = TableState(spec)
            columns = state.schemas[-1].widened(
                MIN_VERSION, schema or StructType(), [WRITE]
            )
            table.publish(state.with_columns(columns))
        elif (
            replace(table.spec, merge=spec.merge, keep_versions=spec.keep_versions)
            != spec
        ):
            raise ValueError(
                f"the table at {path} was created as {table.spec}, not {spec}"
            )
        elif table.spec != spec:
            table.publish(replace(table.state, spec=spec))
        return table

    def exists(self) -> bool:
        """Return whether a table exists at the path."""
        self._known = load_state(self._records, self._known)
        return self._known is not None

    @property
    def state(self) -> TableState:
        """The latest published table state."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self._known

    @property
    def spec(self) -> TableSpec:
        """The key, conflict rule and layout."""
        return (self._known or self.state).spec

    @property
    def schema(self) -> StructType:
        """The current schema, excluding system columns."""
        return self.state.schemas[-1].schema

    @property
    def version(self) -> int:
        """The latest committed version, or ``MIN_VERSION`` if there are no commits."""
        return self.state.version

    def has_reached(self, progress: Progress) -> bool:
        """Return whether the writer has already committed this position or a later one."""
        committed_position = self.state.progress.get(progress.writer)
        return (
            committed_position is not None and committed_position >= progress.position
        )

    def mark(self, progress: Progress) -> None:
        """Record a writer's progress without committing any rows."""
        state = self.state
        self.publish(replace(state, progress={**state.progress, **dict([progress])}))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of a committed, unexpired version (default: latest)."""
        state = self.state
        if version is None:
            version = state.version
        elif version not in {
            state.horizon,
            *(commit.version for commit in state.commits),
        }:
            raise VersionError(
                f"version {version} of {self.path} was not committed or has expired"
            )
        return Snapshot.at(self.files, state, version)

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version committed at or before ``timestamp``."""
        cutoff = commit_time(timestamp)
        versions = [
            commit.version
            for commit in self.state.commits
            if commit.commit_time <= cutoff
        ]
        if not versions:
            raise VersionError(f"{self.path} has no version as old as {timestamp}")
        return versions[-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the live rows as of a version, using that version's schema."""
        return self.snapshot(version).rows()

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the live rows for the given keys. The key filter is applied before merging."""
        return self.snapshot(version).rows(keys_df)

    def written_after(self, version: int, end_version: int | None = None) -> DataFrame:
        """Read the rows and tombstones committed after ``version`` from those commits' files."""
        return read_changes_after(self.snapshot(end_version), version)

    def history(self, end_version: int | None = None) -> History:
        """Return retained versions as a change log in the end version's schema, e.g. for diffs."""
        return build_history(self.snapshot(end_version))

    def column_changes(
        self, start_version: int, end_version: int
    ) -> list[ColumnAlteration]:
        """List the columns added, dropped, renamed or widened between two versions."""
        return self.snapshot(end_version).columns.alterations_since(
            self.snapshot(start_version).columns
        )

    def overwrite(
        self, batch: DataFrame, **options: Unpack[WriteOptions]
    ) -> Commit | None:
        """Overwrite data and schema with the deduplicated batch. Earlier versions stay readable."""
        return self._write(
            WriteRequest(
                "overwrite", batch, WriteMode.REPLACE, self._winners, **options
            )
        )

    def bulk_insert(
        self, batch: DataFrame, **options: Unpack[WriteOptions]
    ) -> Commit | None:
        """Overwrite data and schema without deduplicating, shuffling only for key partitions."""
        return self._write(
            WriteRequest("bulk_insert", batch, WriteMode.REPLACE, **options)
        )

    def insert(
        self, batch: DataFrame, **options: Unpack[WriteOptions]
    ) -> Commit | None:
        """Append the batch without a key lookup. Duplicate keys produce multiple rows."""
        return self._write(WriteRequest("insert", batch, WriteMode.APPEND, **options))

    def upsert(
        self, batch: DataFrame, **options: Unpack[WriteOptions]
    ) -> Commit | None:
        """Insert or fully replace rows by key, according to the table's conflict rule.

        If the batch has an ``_op`` column, rows marked ``delete`` delete their key instead.
        """
        return self._write(
            WriteRequest("upsert", batch, WriteMode.MERGE, self._winners, **options)
        )

    def delete(
        self, keys_df: DataFrame, **options: Unpack[WriteOptions]
    ) -> Commit | None:
        """Delete the given keys unconditionally. Unknown and duplicate keys have no effect."""
        spec = self.spec
        tombstones = cast_keys(keys_df, spec, self.schema)
        if spec.conflict is Conflict.ORDERING:
            # Copy the stored row's ordering values so that the tombstone supersedes it.
            tombstones = self.lookup(tombstones).select(*spec.keys, *spec.order_by)
        tombstones = tombstones.withColumn(OP, lit(DELETE))
        return self._write(
            WriteRequest(
                "delete", tombstones, WriteMode.MERGE, DataFrame.distinct, **options
            )
        )

    def restore(self, version: int, **options: Unpack[WriteOptions]) -> Commit | None:
        """Restore the rows of an earlier version as a new commit, keeping the current schema.

        Only keys written since that version are compared, and only differences are written. With
        ``Conflict.ORDERING``, older rows would be ignored as stale, so the table is overwritten.
        """
        current = self.snapshot()
        target = replace(self.snapshot(version), columns=current.columns)
        if self.spec.conflict is Conflict.ORDERING:
            return self._write(
                WriteRequest("restore", target.entries(), WriteMode.REPLACE, **options)
            )
        keys = self.spec.keys
        value_columns = [name for name in self.schema.names if name not in keys]
        changes_df = read_changes_after(current, version)
        restore_df = (
            compare_rows(
                current.rows(changes_df), target.rows(changes_df), keys, value_columns
            )
            .filter("change_kind <> 'unchanged'")
            .select(
                *keys, "new.*", expr(f"IF(new IS NULL, '{DELETE}', 'restore') AS {OP}")
            )
        )
        return self._write(
            WriteRequest("restore", restore_df, WriteMode.MERGE, **options)
        )

    def alter(
        self,
        rename: Mapping[str, str] | None = None,
        widen: Mapping[str, DataType] | None = None,
        drop: Collection[str] = (),
        at: datetime | None = None,
    ) -> Commit:
        """Rename, widen and drop columns in metadata only. Lossy type changes are rejected."""
        state, rename = self.state, rename or {}
        if required_columns := {*rename, *drop} & state.spec.columns:
            raise SchemaError(f"the table's spec depends on {sorted(required_columns)}")
        columns = state.schemas[-1].altered(
            state.next_version, rename, widen or {}, drop
        )
        commit = Commit(
            state.next_version, state.next_commit_time(at), "alter", 0, 0, 0
        )
        self._commit(state.with_columns(columns).with_commit(commit))
        return commit

    def confirm(self, commit: Commit) -> Commit:
        """Read a commit back through a new table handle, and raise on a row count mismatch.

        Only the commit's own files are read, so the cost scales with batch size, not table size.
        """
        snapshot = KeyedTable(self.spark, self.path).snapshot(commit.version)
        row_count = read_stored_rows_after(snapshot, commit.version - 1).count()
        if row_count != commit.written_rows:
            raise RuntimeError(
                f"{self.path}: wrote {commit}, but read back {row_count} rows"
            )
        return commit

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Later commits refresh the entry."""
        self.publish(replace(self.state, catalog_name=name))

    def publish(self, state: TableState) -> None:
        """Make ``state`` visible to all readers. It must be derived from the latest state."""
        if state != self._known:
            self._known = save_state(self._records, state)
        if state.catalog_name:
            publish_view(
                state.catalog_name, Snapshot.at(self.files, state, state.version)
            )

    def _winners(self, batch: DataFrame) -> DataFrame:
        spec = self.spec
        order_by = [name for name in spec.batch_order if name in batch.columns]
        return precombine(batch, spec.keys, order_by).drop(*spec.tiebreak)

    def _write(self, request: WriteRequest) -> Commit | None:
        if request.progress and self.has_reached(request.progress):
            logger.info(
                "%s already holds %s; nothing written", self.path, request.progress
            )
            # The first attempt may have failed between its commit and the catalog update.
            self.publish(self.state)
            return None
        # Appends go into the base, so compact first or older pending changes would override them.
        state = (
            fold(self.snapshot()) if request.effect is WriteMode.APPEND else self.state
        )
        if not (state := request.store(self.files, state)):
            return None
        self._commit(compact_if_due(Snapshot.at(self.files, state, state.version)))
        return state.commits[-1]

    def _commit(self, state: TableState) -> None:
        if self.audit:
            self.audit(Snapshot.at(self.files, state, state.version))
        keep_versions = state.spec.keep_versions
        if keep_versions and len(state.commits) > keep_versions:
            state = state.from_version(state.commits[-keep_versions].version)
        self.publish(state)
        logger.info("%s: %s", self.path, state.commits[-1])

"""Table metadata: commits, schema versions and the folders that hold the data files.

Rows are written to a new folder and become visible only once a new metadata revision references
it. Publishing a revision is a single small-file rename, which makes every write atomic. A table
supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql.types import StructType

from tidetable.filesystem import Folder
from tidetable.functions.times import commit_time
from tidetable.operators.evolution import SchemaError, merge_schemas
from tidetable.operators.history import MIN_VERSION
from tidetable.table.columns import SchemaVersion
from tidetable.table.spec import TableSpec


class Progress(NamedTuple):
    """A writer's checkpoint, saved with its commit so that replayed batches can be detected."""

    writer: str
    position: int


@dataclass(frozen=True)
class Commit:
    """A completed write, with counts of input, rejected (null key) and written (post-merge) rows.

    The counts are unknown for imported commits. ``batch_rows`` and ``rejected_rows`` are for
    monitoring only, since Spark stage retries inflate them.
    """

    version: int
    commit_time: str
    operation: str
    batch_rows: int | None = None
    rejected_rows: int | None = None
    written_rows: int | None = None


@dataclass(frozen=True)
class Base:
    """A folder of base files, whose rows are already merged as of ``version``.

    ``replaces`` lists the partitions it supersedes in earlier bases; ``None`` means all of them.
    ``loaded`` is true if a commit wrote the folder and false if a maintenance job did.
    """

    version: int
    folder: str
    size: int
    replaces: list[str] | None = None
    loaded: bool = False


@dataclass(frozen=True)
class ChangeSet:
    """A folder with the upserts and deletes for versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str
    size: int


@dataclass(frozen=True)
class TableState:
    """The metadata needed to read any retained version. Each sequence is ordered by version.

    Versions before ``horizon`` have expired.
    """

    spec: TableSpec
    schemas: tuple[SchemaVersion, ...] = (SchemaVersion(MIN_VERSION, StructType(), {}),)
    commits: tuple[Commit, ...] = ()
    bases: tuple[Base, ...] = ()
    change_sets: tuple[ChangeSet, ...] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    catalog_name: str | None = None
    horizon: int = MIN_VERSION
    next_version: int = 1
    revision: int = 0

    @property
    def version(self) -> int:
        """The latest committed version, or ``MIN_VERSION`` if there are no commits."""
        return self.commits[-1].version if self.commits else MIN_VERSION

    @property
    def file_schema(self) -> StructType:
        """The merged schema for reading the data files of every version."""
        return reduce(merge_schemas, (entry.file_schema for entry in self.schemas))

    @property
    def folders(self) -> set[str]:
        """The folders referenced by at least one retained version."""
        return {entry.folder for entry in (*self.bases, *self.change_sets)}

    def next_commit_time(self, timestamp: datetime | None) -> str:
        """Return ``timestamp`` as a commit time, or else the later of now and the last commit's."""
        if timestamp:
            return commit_time(timestamp)
        previous_times = [commit.commit_time for commit in self.commits[-1:]]
        return max([commit_time(datetime.now(timezone.utc)), *previous_times])

    def columns_at(self, version: int) -> SchemaVersion:
        """Return the schema as of ``version``."""
        return [entry for entry in self.schemas if entry.since <= version][-1]

    def base_version(self, version: int) -> int:
        """Return the latest base version at or before ``version``, or ``MIN_VERSION`` if none."""
        base_versions = (base.version for base in self.bases if base.version <= version)
        return max(base_versions, default=MIN_VERSION)

    def bases_at(self, version: int) -> list[tuple[Base, list[str]]]:
        """Return the bases active at ``version``, each paired with its superseded partitions."""
        active_bases: list[tuple[Base, list[str]]] = []
        replaced_partitions: set[str] = set()
        for base in reversed([base for base in self.bases if base.version <= version]):
            if not (base.replaces and replaced_partitions.issuperset(base.replaces)):
                active_bases.append((base, sorted(replaced_partitions)))
            if base.replaces is None:
                break
            replaced_partitions.update(base.replaces)
        return active_bases

    def pending_at(self, version: int) -> list[ChangeSet]:
        """Return the uncompacted change sets that must be merged to read ``version``."""
        return self.change_sets_between(self.base_version(version), version)

    def parts_at(self, version: int) -> list[Base | ChangeSet]:
        """Return all bases and change sets needed to read ``version``."""
        return [
            *(base for base, _ in self.bases_at(version)),
            *self.pending_at(version),
        ]

    def change_sets_between(self, after: int, up_to: int) -> list[ChangeSet]:
        """Return the change sets that overlap the version range ``(after, up_to]``."""
        return [
            change_set
            for change_set in self.change_sets
            if max(change_set.first, after + 1) <= min(change_set.last, up_to)
        ]

    def with_columns(self, updated: SchemaVersion) -> TableState:
        """Return the state with a schema version appended, unless it matches the current one."""
        current = self.schemas[-1]
        if (updated.schema, updated.stored_as) == (current.schema, current.stored_as):
            return self
        key_cols = set(current.stored_as) & set(
            self.spec.keys if self.spec.key_partitions else ()
        )
        if any(
            updated.schema[key].dataType != current.schema[key].dataType
            for key in key_cols
        ):
            raise SchemaError(
                "partitions are computed from the key, so its type cannot change"
            )
        return replace(self, schemas=(*self.schemas, updated))

    def with_base(self, base: Base) -> TableState:
        """Return the state with ``base`` inserted after any other bases of the same version."""
        bases = sorted([*self.bases, base], key=lambda entry: entry.version)
        return replace(self, bases=tuple(bases))

    def with_commit(
        self, commit: Commit, progress: Progress | None = None
    ) -> TableState:
        """Return the state with ``commit`` appended and any writer progress recorded."""
        return replace(
            self,
            commits=(*self.commits, commit),
            next_version=commit.version + 1,
            progress={**self.progress, **dict([progress] if progress else [])},
        )

    def from_version(self, horizon: int) -> TableState:
        """Return the state without versions before ``horizon`` or folders only they reference."""
        retained = {base.folder for base, _ in self.bases_at(horizon)}
        base_version = self.base_version(horizon)
        return replace(
            self,
            horizon=horizon,
            commits=tuple(
                commit for commit in self.commits if commit.version >= horizon
            ),
            bases=tuple(
                b for b in self.bases if b.version > horizon or b.folder in retained
            ),
            change_sets=tuple(
                entry for entry in self.change_sets if entry.last > base_version
            ),
        )


def save_state(folder: Folder, state: TableState) -> TableState:
    """Publish ``state`` as the next revision; fail if another writer has already published it."""
    state = replace(state, revision=state.revision + 1)
    state_json = json.dumps(asdict(state), default=StructType.jsonValue)
    folder.publish_text(_file_name(state.revision), state_json)
    return state


def load_state(
    folder: Folder, cached_state: TableState | None = None
) -> TableState | None:
    """Load the latest state, or return ``cached_state`` if there is no newer revision.

    Revision numbers are contiguous, so an exponential search finds the latest one
    without listing a folder that grows with every commit.
    """
    revision = start_revision = cached_state.revision if cached_state else 0
    step = 1
    while step:
        if folder.has(_file_name(revision + step)):
            revision, step = revision + step, step * 2
        else:
            step //= 2
    if revision == start_revision:
        return cached_state
    metadata = json.loads(folder.read_text(_file_name(revision)))
    metadata["spec"] = TableSpec(**metadata["spec"])
    for schema_entry in metadata["schemas"]:
        schema_entry["schema"] = StructType.fromJson(schema_entry["schema"])
    entry_types = {
        "schemas": SchemaVersion,
        "commits": Commit,
        "bases": Base,
        "change_sets": ChangeSet,
    }
    for name, entry_type in entry_types.items():
        metadata[name] = tuple(entry_type(**entry) for entry in metadata[name])
    return TableState(**metadata)


def _file_name(revision: int) -> str:
    return f"{revision:012d}.json"

"""Write a batch as a table's next version. The caller is responsible for publishing it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum, auto
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.types import StructType

from tidetable.operators.evolution import SchemaError, diff_schemas
from tidetable.operators.history import VersionError
from tidetable.operators.merge import (
    OP,
    SYSTEM_COLUMNS,
    has_non_null_key,
    add_commit_metadata,
)
from tidetable.sinks.partitioned import rebalance_partitions
from tidetable.table.files import WRITE, TableFiles
from tidetable.table.keys import with_key_partitions
from tidetable.table.state import Base, ChangeSet, Commit, Progress, TableState

OBSERVATION_WAIT_SECONDS = 30
_SEEN = ("rows", "keyless")


class WriteMode(Enum):
    """How incoming rows are applied to the existing data."""

    MERGE = auto()
    APPEND = auto()
    REPLACE = auto()


@dataclass(frozen=True)
class WriteRequest:
    """A batch to write to a table. ``reduce``, if given, deduplicates it to one row per key."""

    operation: str
    batch: DataFrame
    effect: WriteMode
    reduce: Callable[[DataFrame], DataFrame] | None = None
    at: datetime | None = None
    version: int | None = None
    progress: Progress | None = None

    def store(self, files: TableFiles, state: TableState) -> TableState | None:
        """Write the batch to a new folder and collect row counts in a single Spark action.

        Returns the updated state, or ``None`` for a streaming batch that adds no rows.
        """
        if not state.spec.keys and (self.reduce or self.effect is WriteMode.MERGE):
            raise ValueError(f"{self.operation} needs a table with keys")
        version = self._version(state)
        commit_time = state.next_commit_time(self.at)
        input_obs = Observation()
        output_obs = Observation()
        has_key = has_non_null_key(state.spec.keys)
        count_expr = count("*").alias("rows")

        df = self.batch.observe(
            input_obs, count_expr, count_if(~has_key).alias("keyless")
        ).filter(has_key)
        df = with_key_partitions(df, state.spec, state.schemas[-1].schema)
        if self.reduce:
            df = self.reduce(df)
        if self.reduce or state.spec.key_partitions:
            partition_cols = [
                name for name in state.spec.partition_by if name in df.columns
            ]
            df = rebalance_partitions(df, partition_cols)
        df = add_commit_metadata(self._with_op(df), version, commit_time).observe(
            output_obs, count_expr
        )
        state = self._make_room(state, df.schema, version)
        folder, size = files.write(df, state, version)

        written_count = _get_observed_metrics(output_obs).get("rows")
        if written_count is None:
            written_count = files.scan(state, [folder]).count()
        if not written_count and self.progress and self.effect is not WriteMode.REPLACE:
            files.remove_if_own(folder)
            return None
        # Spark prunes a stage with no output from the plan, along with its observation.
        input_metrics = (
            _get_observed_metrics(input_obs)
            if written_count
            else dict.fromkeys(_SEEN, self.batch.count())
        )
        commit = Commit(
            version,
            commit_time,
            self.operation,
            *map(input_metrics.get, _SEEN),
            written_count,
        )
        state = state.with_commit(commit, self.progress)
        if self.effect is WriteMode.MERGE:
            change_set = ChangeSet(version, version, folder, size)
            return replace(state, change_sets=(*state.change_sets, change_set))
        replaces = None if self.effect is WriteMode.REPLACE else []
        return state.with_base(Base(version, folder, size, replaces, loaded=True))

    def _version(self, state: TableState) -> int:
        if self.version is not None and self.version <= state.version:
            raise VersionError(f"the table is already at version {state.version}")
        return state.next_version if self.version is None else self.version

    def _with_op(self, rows: DataFrame) -> DataFrame:
        operation = lit(self.operation)
        return rows.withColumn(
            OP, coalesce(OP, operation) if OP in rows.columns else operation
        )

    def _make_room(
        self, state: TableState, schema: StructType, version: int
    ) -> TableState:
        """Return the state with its schema evolved to accept the incoming rows.

        ``REPLACE`` mode also drops non-spec columns that the batch omits or whose type has changed.
        """
        batch_schema = StructType(
            [field for field in schema if field.name not in SYSTEM_COLUMNS]
        )
        schema_version = state.schemas[-1]
        if self.effect is WriteMode.REPLACE:
            changes = diff_schemas(schema_version.schema, batch_schema)
            outdated_cols = {
                change.col_name for change in changes if change.change_kind != "added"
            }
            schema_version = schema_version.altered(
                version, {}, {}, outdated_cols - state.spec.columns
            )
        schema_version = schema_version.widened(
            version, batch_schema, [*state.file_schema.names, WRITE]
        )
        if missing_cols := state.spec.columns - set(schema_version.schema.names):
            raise SchemaError(
                f"the table's spec needs the columns {sorted(missing_cols)}"
            )
        return state.with_columns(schema_version)


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    """Return an action's metrics, or ``{}`` on timeout: Spark may drop their event under load."""
    metrics: dict[str, int] = {}
    fetch_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    fetch_thread.start()
    fetch_thread.join(OBSERVATION_WAIT_SECONDS)
    return dict(metrics)

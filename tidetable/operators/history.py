"""Time travel queries over a table's change log and completed commits.

Each key has at most one row per version, so the size of a per-key window is bounded by the number
of commits, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, substring, when

from tidetable.functions.sql_text import quote_identifiers
from tidetable.functions.times import commit_date_prefix, commit_time
from tidetable.operators.merge import (
    COMMIT_TIME,
    IS_NOT_DELETED,
    SYSTEM_COLUMNS,
    VERSION,
    keep_latest,
    filter_by_keys,
)

# Sentinels for "before the first version" and "after the last version".
MIN_VERSION = -(2**63)
LATEST = 2**63 - 1

ROWS_TRIED_PER_ROW = 100
_CHANGE_KIND = """
    CASE WHEN old <=> new THEN 'unchanged' WHEN old IS NULL THEN 'inserted'
         WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind"""


class VersionError(LookupError):
    """Raised when a version was never committed or has expired."""


@dataclass(frozen=True)
class History:
    """The change log and commit history of a keyed table.

    ``log`` contains the key and value columns, ``_version_no`` and ``_op``. ``commits`` has one row
    per completed write, with ``_version_no`` and ``_commit_time``. Only committed versions are
    visible to readers. If ``log`` already has ``_commit_time``, all its rows are assumed committed.

    Versions before ``horizon`` have expired, and reading them raises ``VersionError``.
    """

    log: DataFrame
    commits: DataFrame
    keys: tuple[str, ...]
    horizon: int = MIN_VERSION

    @property
    def values(self) -> list[str]:
        """The column names, excluding key and system columns."""
        return [
            name
            for name in self.log.columns
            if name not in (*self.keys, *SYSTEM_COLUMNS)
        ]

    @property
    def by_version(self) -> WindowSpec:
        """A window partitioned by key and ordered by ascending version."""
        return Window.partitionBy(*self.keys).orderBy(VERSION)

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version as of ``timestamp``, or ``MIN_VERSION`` if there is none."""
        return self._greatest_versions([col(COMMIT_TIME) <= commit_time(timestamp)])[0]

    def closing_versions(self, *days: date | str) -> list[int]:
        """Return the latest version as of the end of each UTC day, or ``MIN_VERSION`` if none."""
        commit_date = substring(COMMIT_TIME, 1, 8)
        return self._greatest_versions(
            [commit_date <= commit_date_prefix(day) for day in days]
        )

    def committed(self, after: int = MIN_VERSION, up_to: int = LATEST) -> DataFrame:
        """Return committed rows in the version range ``(after, up_to]``, with their commit time.

        The bounds are pushed down to the scan as literals, so files outside the range are skipped.
        """
        self._require(up_to)
        log = self.log
        if after != MIN_VERSION:
            log = log.filter(col(VERSION) > after)
        if up_to != LATEST:
            log = log.filter(col(VERSION) <= up_to)
        if COMMIT_TIME in log.columns:
            return log
        return log.join(self.commits.select(VERSION, COMMIT_TIME), VERSION)

    def state(self, version: int = LATEST) -> DataFrame:
        """Return a snapshot of the live rows as of ``version``, with their commit metadata."""
        return keep_latest(self.committed(up_to=version), self.keys, [VERSION]).filter(
            IS_NOT_DELETED
        )

    def state_of_keys_written_on(self, day: date | str) -> DataFrame:
        """Return the current rows for keys written on the given UTC day.

        Versions before that day's first commit cannot affect the result, so the scan skips them.
        """
        is_on_day = col(COMMIT_TIME).startswith(commit_date_prefix(day))
        first, last = (
            self.commits.filter(is_on_day).agg(F.min(VERSION), F.max(VERSION)).first()
        )
        recent_rows = replace(
            self, log=self.log.filter(col(VERSION) >= first)
        ).committed()
        day_rows = recent_rows.filter((col(VERSION) <= last) & is_on_day)
        rows = filter_by_keys(recent_rows, day_rows, self.keys)
        return keep_latest(rows, self.keys, [VERSION]).filter(IS_NOT_DELETED)

    def first_rows(self, count: int) -> DataFrame:
        """Return the first ``count`` live rows in key order.

        Resolving only the smallest keys in the log is usually enough. Falls back to the full
        snapshot if that yields too few rows.
        """
        first_key = col(self.keys[0])
        min_keys = (
            self.log.select(first_key)
            .orderBy(first_key)
            .limit(count * ROWS_TRIED_PER_ROW)
        )
        upper_bound = min_keys.agg(F.max(first_key)).first()[0]
        candidates = replace(
            self, log=self.log.filter(first_key <= upper_bound)
        ).state()
        has_enough_rows = candidates.count() >= count
        return (
            (candidates if has_enough_rows else self.state())
            .orderBy(*self.keys)
            .limit(count)
        )

    def incremental(self, start_version: int, end_version: int) -> DataFrame:
        """Return the latest change per key in the range ``(start_version, end_version]``.

        Applying the result to the snapshot at ``start_version`` gives the one at ``end_version``.
        """
        self._require(start_version)
        is_live = expr(IS_NOT_DELETED)
        return keep_latest(
            self.committed(start_version, end_version), self.keys, [VERSION]
        ).select(
            *self.keys,
            VERSION,
            (~is_live).alias("deleted"),
            *(when(is_live, col(name)).alias(name) for name in self.values),
        )

    def diff(self, start_version: int, end_version: int) -> DataFrame:
        """Return the keys whose state differs between ``start_version`` and ``end_version``.

        Each row includes ``change_kind``, ``old_<value>`` and ``new_<value>``. Only keys written
        between the versions can differ, so the snapshot at ``end_version`` is never computed.
        """
        changes = keep_latest(
            self.committed(start_version, end_version), self.keys, [VERSION]
        )
        old_snapshot = self.state(start_version).select(
            *self.keys, self._image().alias("old")
        )
        joined = changes.select(*self.keys, self._image().alias("new")).join(
            old_snapshot, [*self.keys], "left"
        )
        diff_cols = (
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in self.values
        )
        return joined.filter("NOT old <=> new").select(
            *self.keys, expr(_CHANGE_KIND), *diff_cols
        )

    def transitions(self) -> DataFrame:
        """Return each committed row's ``old`` and ``new`` images, null if absent or deleted."""
        return (
            self.committed()
            .select(*self.keys, VERSION, COMMIT_TIME, self._image().alias("new"))
            .withColumn("old", lag("new").over(self.by_version))
        )

    def audit_trail(self) -> DataFrame:
        """Return every committed row with its per-key revision number and validity interval."""
        next_commit_time = lead(COMMIT_TIME).over(self.by_version)
        return self.committed().withColumns(
            {
                "revision": row_number().over(self.by_version).cast("long"),
                "valid_from": col(COMMIT_TIME),
                "valid_to": next_commit_time,
                "is_current": next_commit_time.isNull() & expr(IS_NOT_DELETED),
            }
        )

    def lost_rows(self, day: date | str) -> DataFrame:
        """Return the last live values of keys whose latest row is a delete committed on ``day``."""
        latest_row_sql = (
            f"max_by(struct({VERSION}, {quote_identifiers(self.values)}), {VERSION})"
        )
        rows = self.committed()
        deletes = rows.filter(
            ~expr(IS_NOT_DELETED) & col(COMMIT_TIME).startswith(commit_date_prefix(day))
        )
        return (
            filter_by_keys(rows, deletes, self.keys)
            .groupBy(*self.keys)
            .agg(
                expr(f"max(struct({VERSION}, {COMMIT_TIME})) AS _last"),
                expr(f"{latest_row_sql} FILTER (WHERE {IS_NOT_DELETED}) AS _live"),
            )
            .filter(f"_live.{VERSION} < _last.{VERSION}")
            .filter(col(f"_last.{COMMIT_TIME}").startswith(commit_date_prefix(day)))
            .select(
                *self.keys,
                *(col("_live")[name].alias(name) for name in self.values),
                col(f"_live.{VERSION}").alias("source_version"),
                col(f"_last.{VERSION}").alias("deleted_version"),
            )
        )

    def _image(self) -> Column:
        return expr(
            f"IF({IS_NOT_DELETED}, struct({quote_identifiers(self.values)}), NULL)"
        )

    def _require(self, version: int) -> None:
        if version < self.horizon:
            raise VersionError(f"the versions before {self.horizon} have expired")

    def _greatest_versions(self, conditions: Sequence[Column]) -> list[int]:
        versions = self.commits.agg(
            *(F.max(when(cond, col(VERSION))) for cond in conditions)
        )
        return [
            MIN_VERSION if version is None else version for version in versions.first()
        ]


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, returning ``old`` and ``new`` structs and ``change_kind``.

    ``change_kind`` is inserted, deleted, updated or unchanged. The comparison is null-safe and
    treats NaN values as equal.
    """
    struct_sql = f"struct({quote_identifiers(value_cols)})"
    return (
        old_df.select(*keys, expr(f"{struct_sql} AS old"))
        .join(
            new_df.select(*keys, expr(f"{struct_sql} AS new")), list(keys), "full_outer"
        )
        .selectExpr("*", _CHANGE_KIND)
    )

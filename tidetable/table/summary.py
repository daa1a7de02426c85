"""Grouped aggregates of a keyed table, maintained incrementally from its commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tidetable.functions.sql_text import identifier
from tidetable.functions.sums import finalize_sum, partial_sums
from tidetable.operators.merge import IS_NOT_DELETED
from tidetable.scratch import materialize, temporary_path
from tidetable.table.keyed_table import KeyedTable
from tidetable.table.spec import TableSpec
from tidetable.table.state import Progress

_SOURCE = "source"


class IncrementalSummary:
    """A materialized ``GROUP BY`` over the non-deleted rows of ``source``.

    Each group has ``row_count``, one count per condition in ``counts``, and ``<name>_count`` and
    ``<name>_sum`` for each column in ``sums``. A refresh processes only the keys written since the
    last one, subtracting their old rows from the aggregates and adding their new rows. If the
    source has key partitions, only the affected ones are read. A full scan of the source happens
    only on the first refresh, or when the last consumed version has expired.
    """

    def __init__(
        self,
        source: KeyedTable,
        path: str,
        group_by: Mapping[str, Column],
        counts: Mapping[str, Column] | None = None,
        sums: Sequence[str] = (),
    ) -> None:
        self.source = source
        self._groups = [*group_by]
        self._counts = [*(counts or {})]
        self._sums = sums
        measures = {"row_count": lit(1)}
        measures |= {
            name: when(cond, 1).otherwise(0) for name, cond in (counts or {}).items()
        }
        for name in sums:
            measures |= partial_sums(name)
        self._parts = [*measures]
        self._contribution = [
            expr.alias(name) for name, expr in {**group_by, **measures}.items()
        ]
        schema = self._totals(source.read().select(*self._contribution)).schema
        self.table = KeyedTable.create(source.spark, path, TableSpec(), schema)

    @property
    def consumed_version(self) -> int | None:
        """The source version that the aggregates reflect, committed atomically with them."""
        return self.table.state.progress.get(_SOURCE)

    def refresh(self) -> None:
        """Update the aggregates to the source's latest commit."""
        since = self.consumed_version
        until = self.source.version
        if since == until:
            return
        with temporary_path(self.source.spark, "summary") as temp_path:
            if since is None or since < self.source.state.horizon:
                contributions_df = self.source.read(until).select(*self._contribution)
            else:
                delta_df = self._change(since, until, temp_path)
                contributions_df = (
                    self.table.read().select(*delta_df.columns).union(delta_df)
                )
            agg_df = self._totals(contributions_df).filter("row_count > 0")
            self.table.bulk_insert(
                agg_df.to(self.table.schema), progress=Progress(_SOURCE, until)
            )

    def read(self) -> DataFrame:
        """Return one row of aggregates per non-empty group."""
        sum_cols = [
            column
            for name in self._sums
            for column in (f"{name}_count", finalize_sum(name).alias(f"{name}_sum"))
        ]
        return self.table.read().select(
            *self._groups, "row_count", *self._counts, *sum_cols
        )

    def _change(self, since: int, until: int, temp_path: str) -> DataFrame:
        """Return aggregate deltas. Old rows are looked up once and reused to derive new rows."""
        old_snapshot = replace(self.source.snapshot(until), version=since)
        changes_df = self.source.written_after(since, until)
        old_df = materialize(old_snapshot.entries(changes_df), temp_path)
        has_bulk_load = any(
            base.loaded and base.version > since for base in old_snapshot.state.bases
        )
        new_df = (
            self.source.lookup(changes_df, until)
            if has_bulk_load
            else old_snapshot.merge(old_df, changes_df)
        )
        added_df, removed_df = (
            df.filter(IS_NOT_DELETED).select(*self._contribution)
            for df in (new_df, old_df)
        )
        negated_exprs = (f"-{identifier(name)}" for name in self._parts)
        return added_df.union(
            removed_df.selectExpr(*map(identifier, self._groups), *negated_exprs)
        )

    def _totals(self, contributions_df: DataFrame) -> DataFrame:
        agg_exprs = (F.sum(name).alias(name) for name in self._parts)
        return contributions_df.groupBy(*self._groups).agg(*agg_exprs)

"""A materialized join of two source tables, updated incrementally as either one changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.merge import DELETE, OP, delete_by_key, filter_by_keys
from tidetable.operators.skew import salted_join
from tidetable.scratch import materialize, staged, temporary_path
from tidetable.session import run_concurrently
from tidetable.sources.literal import create_empty_dataframe
from tidetable.streaming.consumer import Consumer
from tidetable.streaming.replication import Replica
from tidetable.table import KeyedTable, Progress, TableSpec
from tidetable.table.spec import DEFAULT_BUCKETS

PARENT_LIVE = "parent_live"
_PARENT_BUCKET = "_parent_bucket"


class JoinedTable:
    """A left join of the live rows of ``children`` to ``parents`` on the foreign key ``on``.

    ``parent_live`` indicates whether a matching parent exists; if not, the parent columns are null.
    A batch rewrites only child rows that changed or whose parent changed. The table is partitioned
    by a hash of the parent key, so looking up a parent's children reads one partition.
    """

    def __init__(
        self,
        children: Replica,
        parents: Replica,
        on: str,
        path: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._children = children
        self._parents = parents
        self._on = on
        self._buckets = buckets
        (self._parent_key,) = parents.keys
        self._details = [
            name for name in parents.row_schema.names if name != self._parent_key
        ]
        if duplicate_columns := {*self._details} & {*children.row_schema.names}:
            raise ValueError(
                f"both tables have the columns {sorted(duplicate_columns)}; leave them out of one"
            )
        spark = children.table.spark
        # Include the bucket count in the name so the table can't be reopened with a different count.
        self._bucket_column = f"{_PARENT_BUCKET}_of_{buckets}"
        empty_parents_df = self._by_link(
            create_empty_dataframe(spark, parents.row_schema)
        )
        empty_joined_df = create_empty_dataframe(spark, children.row_schema).join(
            empty_parents_df, on
        )
        spec = TableSpec(children.keys, partition_by=(self._bucket_column,))
        self.table = KeyedTable.create(
            spark, path, spec, self._placed(empty_joined_df).schema
        )

    def start(
        self, consumer: Consumer, parent_extract: DataFrame | None = None
    ) -> StreamingQuery:
        """Load the optional parent extract once, before any child rows, then start streaming."""
        if parent_extract is not None:
            self._parents.load_extract(parent_extract)
        return consumer.for_each_batch(
            consumer.records().select("seq", "data"), self.apply
        )

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Commit a batch to both replicas, then update the joined table in a single commit."""
        spark = self.table.spark
        with staged(batch) as records, temporary_path(spark, "joined") as temp_dir:

            def apply_and_get_changed_keys(replica: Replica) -> DataFrame:
                projected_df = replica.changes(records).select(
                    "row", "operation", "event_time", "seq"
                )
                changes = materialize(projected_df, temp_dir)
                replica.apply_changes(changes, progress)
                return changes.select("row.*").select(*replica.keys).distinct()

            changed_keys = run_concurrently(
                spark, apply_and_get_changed_keys, [self._children, self._parents]
            )
            self.table.upsert(
                self._rejoined(*changed_keys, temp_dir), progress=progress
            )

    def read(self) -> DataFrame:
        """Return the child columns, ``parent_live`` and the parent's non-key columns."""
        child_columns = self._children.row_schema.names
        return self.table.read().select(*child_columns, PARENT_LIVE, *self._details)

    def _rejoined(
        self, child_keys_df: DataFrame, parent_keys_df: DataFrame, temp_dir: str
    ) -> DataFrame:
        keys = self._children.keys
        on = self._on
        columns = self._children.row_schema.names
        join_keys_df = parent_keys_df.select(self._link())
        buckets = [
            row[0] for row in join_keys_df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = self.table.read().filter(col(self._bucket_column).isin(buckets))
        unchanged_df = delete_by_key(
            filter_by_keys(pruned_df, join_keys_df, [on]), child_keys_df, keys
        )
        changed_df = self._children.table.lookup(child_keys_df)
        children_df = materialize(
            changed_df.select(*columns).union(unchanged_df.select(*columns)), temp_dir
        )

        lookup_keys_df = children_df.select(col(on).alias(self._parent_key))
        parents_df = self._by_link(self._parents.table.lookup(lookup_keys_df))
        joined_df = salted_join(children_df, parents_df, [on], "left", keys).fillna(
            False, [PARENT_LIVE]
        )
        deletes_df = delete_by_key(child_keys_df, children_df, keys).withColumn(
            OP, lit(DELETE)
        )
        return self._placed(joined_df).unionByName(deletes_df, allowMissingColumns=True)

    def _link(self) -> Column:
        """Return the parent key, cast and aliased to match the child's foreign key."""
        key_type = self._children.row_schema[self._on].dataType
        return col(self._parent_key).try_cast(key_type).alias(self._on)

    def _by_link(self, parents: DataFrame) -> DataFrame:
        return parents.select(
            self._link(), lit(True).alias(PARENT_LIVE), *self._details
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._on), lit(self._buckets)).cast("int")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._bucket_column, self._bucket())

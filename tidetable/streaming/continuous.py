"""Stateless transformations on a change stream: SQL filters and lookup joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidetable.operators.envelope import SourceTable, flatten_envelope, read_changes


def query_changes(
    records: DataFrame,
    row_schema: StructType,
    sql: str,
    parameters: Mapping[str, object],
    view: str = "changes",
    source: SourceTable | None = None,
) -> DataFrame:
    """Run SQL with bound parameters over the parsed changes, registered as the temporary ``view``.

    If ``source`` is set, the view is limited to that table and other tables' rows are not parsed.
    """
    changes = read_changes(records, row_schema, source).drop("data", "record")
    flatten_envelope(changes).createOrReplaceTempView(view)
    return records.sparkSession.sql(sql, args=dict(parameters))


def enrich(
    events: DataFrame, event_key: str, dimension: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join events to ``dimension`` on ``event_key = lookup_key``; ``known`` flags matches.

    ``dimension`` is a static table with one row per key. Spark broadcasts it if it is small enough;
    otherwise, adaptive query execution splits a hot key's events across multiple tasks.
    """
    lookup = dimension.withColumn("known", lit(True)).withColumnRenamed(
        lookup_key, event_key
    )
    return events.join(lookup, event_key, "left").withColumn(
        "known", col("known").isNotNull()
    )

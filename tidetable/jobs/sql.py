"""Run SQL against stored tables, referenced by catalog name or by path."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.sql_text import quote_qualified_name
from tidetable.functions.times import commit_date_prefix
from tidetable.operators.merge import COMMIT_TIME
from tidetable.table import KeyedTable


def register_temp_views(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Register each table's current rows, including commit times, as a temporary view."""
    for name, path in paths.items():
        KeyedTable(spark, path).read().createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run a parameterized query, binding values to ``:name`` markers to prevent SQL injection."""
    return spark.sql(query, args=dict(parameters))


def rows_committed_on(
    spark: SparkSession, table_name: str, day: date | str
) -> DataFrame:
    """Return the current rows that were last written on a UTC date. This is not time travel.

    The filter uses a prefix match because, unlike a substring, it is pushed down to Parquet.
    """
    return run_sql(
        spark,
        f"SELECT * FROM IDENTIFIER(:table) WHERE startswith({COMMIT_TIME}, :day)",
        {"table": quote_qualified_name(table_name), "day": commit_date_prefix(day)},
    )

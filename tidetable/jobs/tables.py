"""Batch writes to keyed tables, with read-after-write verification."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidetable.operators.evolution import ColumnChange, diff_schemas
from tidetable.operators.merge import has_non_null_key
from tidetable.scratch import materialize
from tidetable.sources.literal import create_dataframe
from tidetable.table import Commit, KeyedTable, TableSpec
from tidetable.table.columns import ColumnAlteration

logger = logging.getLogger(__name__)


def load_table(
    batch_df: DataFrame, path: str, name: str, spec: TableSpec, bulk: bool = False
) -> KeyedTable:
    """Create or replace a table from a batch, and register it in the catalog as ``name``.

    Rows are deduplicated by key unless ``bulk`` is set.
    """
    table = KeyedTable.create(batch_df.sparkSession, path, spec)
    table.confirm(table.bulk_insert(batch_df) if bulk else table.overwrite(batch_df))
    table.register(name)
    return table


def upsert_then_delete(
    table: KeyedTable, batch_df: DataFrame | None, keys_df: DataFrame | None
) -> list[Commit]:
    """Run an upsert and then a delete as separate commits. Pass ``None`` to skip either."""
    commits = []
    for write, df in ((table.upsert, batch_df), (table.delete, keys_df)):
        if df is not None:
            commits.append(table.confirm(write(df)))
    return commits


def evolve_table(
    table: KeyedTable, batch_df: DataFrame, at: datetime | None = None
) -> list[ColumnChange]:
    """Upsert a batch with a newer schema and return the resulting schema changes."""
    old_schema = table.schema
    table.confirm(table.upsert(batch_df, at=at))
    logger.info("schema before: %s", old_schema.simpleString())
    logger.info("schema after: %s", table.schema.simpleString())
    return diff_schemas(old_schema, table.schema)


class VersionDiff(NamedTuple):
    """Schema and row changes between two table versions."""

    columns: list[ColumnAlteration]
    rows: DataFrame


def review_changes(
    spark: SparkSession, path: str, start_version: int, end_version: int
) -> VersionDiff:
    """Diff two versions using the later schema, so schema changes don't appear as row changes."""
    if start_version > end_version:
        raise ValueError(f"version {start_version} is later than version {end_version}")
    table = KeyedTable(spark, path)
    return VersionDiff(
        table.column_changes(start_version, end_version),
        table.history(end_version).diff(start_version, end_version),
    )


def delete_and_report(table: KeyedTable, keys_df: DataFrame) -> DataFrame:
    """Delete keys and return each with its ``outcome`` (deleted or not_found) and last values."""
    keys = [*table.spec.keys]
    old_snapshot = table.snapshot()
    table.confirm(table.delete(keys_df))
    requested_df = keys_df.select(*keys).filter(has_non_null_key(keys)).distinct()
    deleted_df = old_snapshot.rows(requested_df).withColumn("outcome", lit("deleted"))
    value_columns = [
        name for name in old_snapshot.columns.schema.names if name not in keys
    ]
    report_df = requested_df.join(deleted_df, keys, "left").fillna(
        "not_found", ["outcome"]
    )
    return report_df.select(*keys, "outcome", *value_columns)


def apply_corrections(
    table: KeyedTable, rows: Iterable[Sequence], deleted_keys: Iterable[Sequence]
) -> list[Commit]:
    """Apply a small set of manual upserts and deletes, typed by the table's schema.

    Nothing is written if any row or key doesn't match the schema.
    """
    schema = table.schema
    key_schema = StructType([schema[key] for key in table.spec.keys])
    batch_df = create_dataframe(table.spark, rows, schema)
    return upsert_then_delete(
        table, batch_df, create_dataframe(table.spark, deleted_keys, key_schema)
    )


def recover_deleted(table: KeyedTable, day: date | str) -> DataFrame:
    """Restore rows deleted on ``day`` in one commit and return them. Skips keys written since."""
    recovered_df = materialize(table.history().lost_rows(day))
    table.confirm(table.upsert(recovered_df.drop("source_version", "deleted_version")))
    return recovered_df

"""One-time extracts of database tables, validated against the source row count.

Validation requires a source that is not changing, such as a snapshot or a paused replica.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.sql_text import identifier, literal
from tidetable.operators.envelope import SourceTable
from tidetable.operators.selection import Selection
from tidetable.session import run_concurrently
from tidetable.sinks.csv_export import stringify_array_columns, read_csv, write_csv
from tidetable.sources.database import DEFAULT_NUM_RANGES, Database
from tidetable.table import KeyedTable, TableSpec
from tidetable.table.snapshot import Snapshot


def full_load(
    database: Database,
    source: SourceTable,
    path: str,
    split_column: str,
    num_ranges: int,
) -> KeyedTable:
    """Extract a table in parallel key ranges, recording each row's range in ``range_no``."""
    key_ranges = database.key_ranges(source, split_column, num_ranges)
    df = database.read(source, key_ranges).withColumn("range_no", key_ranges.number())
    return _write_with_row_count_check(df, path, database.count(source))


def migrate(
    spark: SparkSession,
    database: Database,
    selection: Selection,
    target_path: str,
    split_columns: Mapping[SourceTable, str] | None = None,
    num_ranges: int = DEFAULT_NUM_RANGES,
) -> DataFrame:
    """Copy each selected table to ``<target_path>/<schema>/<table>``, overwriting earlier copies.

    Tables with an entry in ``split_columns`` are read in parallel ranges of that column. Returns
    one row of statistics per table, computed from the copy.
    """

    def copy_table(source: SourceTable) -> DataFrame:
        split_column = (split_columns or {}).get(source)
        df = database.read(
            source,
            split_column and database.key_ranges(source, split_column, num_ranges),
        )
        path = "/".join([target_path, *map(folder_name, source)])
        table = _write_with_row_count_check(df, path, database.count(source))
        return _compute_statistics(
            source, table.read().select(*map(identifier, df.columns))
        )

    selected_tables = [
        source for source in database.tables() if selection.selects(source)
    ]
    if not selected_tables:
        raise ValueError(f"no table of the source matches {selection}")
    return reduce(DataFrame.union, run_concurrently(spark, copy_table, selected_tables))


def extract_to_csv(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` to CSV, with arrays as comma-separated strings, and read the output back."""
    flat_df = stringify_array_columns(df)
    write_csv(flat_df, path, replace)
    return read_csv(df.sparkSession, path, flat_df.schema)


def folder_name(name: str) -> str:
    """Encode a source name as a single path segment, preventing path traversal."""
    return quote(name, safe="").replace(".", "%2E")


def _write_with_row_count_check(
    df: DataFrame, path: str, expected_count: int
) -> KeyedTable:
    """Write ``df`` and publish it to readers only if the written row count matches the source."""
    table = KeyedTable.create(df.sparkSession, path, TableSpec())

    def validate_row_count(snapshot: Snapshot) -> None:
        if (actual_count := snapshot.rows().count()) != expected_count:
            raise RuntimeError(
                f"{path}: copied {actual_count} rows, but the source has {expected_count}"
            )

    table.audit = validate_row_count
    table.bulk_insert(df)
    return KeyedTable(df.sparkSession, path)


def _compute_statistics(source: SourceTable, df: DataFrame) -> DataFrame:
    columns = [identifier(name) for name in df.columns]
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in columns)
    return df.selectExpr(
        f"{literal(source.schema_name)} AS schema_name",
        f"{literal(source.table_name)} AS table_name",
        "count(*) AS row_count",
        f"{len(columns)} AS column_count",
        f"count(DISTINCT {columns[0]}) AS key_count",
        f"coalesce(sum({null_count_sql}), 0) AS null_cells",
    )

"""Register a table in the Spark catalog so it can be queried by name in SQL.

The catalog entry is a view over an external Parquet table that covers the table's directories.
Replacing the view switches SQL readers to the next version in a single step, and querying it
requires only Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tidetable.filesystem import Folder
from tidetable.functions.sql_text import (
    identifier,
    quote_identifiers,
    literal,
    quote_qualified_name,
)
from tidetable.operators.merge import IS_NOT_DELETED, SYSTEM_COLUMNS
from tidetable.table.files import WRITE, build_scan_schema
from tidetable.table.snapshot import Snapshot
from tidetable.table.spec import Conflict

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500


def publish_view(name: str, snapshot: Snapshot) -> None:
    """Create or replace the view ``name`` (optionally ``database.name``) over a snapshot."""
    spark = snapshot.files.spark
    if database := name.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(database)}")
    external_table = _register_files(name, snapshot)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(name)} AS {_build_view_sql(external_table, snapshot)}"
    )


def _register_files(name: str, snapshot: Snapshot) -> str:
    """Register one external table per schema, so the old view works until it is replaced."""
    root = snapshot.files.root
    spark = snapshot.files.spark
    table_ddl = f"""
        ({build_scan_schema(snapshot.state).toDDL()}) USING parquet
        PARTITIONED BY ({quote_identifiers([WRITE, *snapshot.state.spec.partition_by])})
        LOCATION {literal(root.path)}"""
    suffix = f"_files_{hashlib.sha256(table_ddl.encode()).hexdigest()[:12]}"
    external_table = quote_qualified_name(name + suffix)
    # The view is replaced last, so every directory it currently references is already registered.
    view_sql = (
        _get_current_view_sql(spark, name)
        if spark.catalog.tableExists(external_table)
        else ""
    )
    root.create()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
    partition_clauses = (
        clause
        for part in snapshot.state.parts_at(snapshot.version)
        if suffix not in view_sql or literal(part.folder) not in view_sql
        for clause in _iter_partition_clauses(
            spark,
            snapshot.files.path_of(part.folder),
            f"{WRITE} = {literal(part.folder)}",
            snapshot.state.spec.partition_by,
        )
    )
    for clause_batch in batched(partition_clauses, _PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(clause_batch)}"
        )
    return external_table


def _get_current_view_sql(spark: SparkSession, name: str) -> str:
    if not spark.catalog.tableExists(quote_qualified_name(name)):
        return ""
    metadata_rows = spark.sql(
        f"DESCRIBE EXTENDED {quote_qualified_name(name)}"
    ).collect()
    return "".join(
        row.data_type for row in metadata_rows if row.col_name == "View Text"
    )


def _iter_partition_clauses(
    spark: SparkSession, path: str, partition_spec: str, columns: Sequence[str]
) -> Iterator[str]:
    """Yield a ``PARTITION`` clause for each leaf ``column=value`` directory under ``path``."""
    if not columns:
        yield f"PARTITION ({partition_spec}) LOCATION {literal(path)}"
        return
    for name in Folder(spark, path).names():
        if value := unquote(name.partition("=")[2]):
            value_sql = "NULL" if value == _NULL_PARTITION else literal(value)
            nested_spec = f"{partition_spec}, {identifier(columns[0])} = {value_sql}"
            yield from _iter_partition_clauses(
                spark, f"{path}/{name}", nested_spec, columns[1:]
            )


def _build_view_sql(external_table: str, snapshot: Snapshot) -> str:
    """Build the SQL equivalent of ``Snapshot.rows``."""
    spec = snapshot.state.spec
    column_mapping = snapshot.columns.stored_as
    select_exprs = [
        f"{identifier(physical)} AS {identifier(logical)}"
        for logical, physical in column_mapping.items()
    ]
    scan_sql = (
        f"SELECT {', '.join([*select_exprs, *SYSTEM_COLUMNS])} FROM {external_table}"
    )
    if not snapshot.state.pending_at(snapshot.version):
        return f"{scan_sql} WHERE ({snapshot.base_filter}) AND {IS_NOT_DELETED}"

    columns = quote_identifiers([*column_mapping, *SYSTEM_COLUMNS])
    keys = quote_identifiers(spec.keys)
    order_by = ", ".join(f"{identifier(name)} DESC" for name in snapshot.rank)
    candidates_sql = f"SELECT {columns} FROM pending"
    if spec.conflict is Conflict.ORDERING:
        candidates_sql += f" UNION ALL SELECT {columns} FROM base LEFT SEMI JOIN pending USING ({keys})"
    return f"""
        WITH base AS ({scan_sql} WHERE {snapshot.base_filter}),
        pending AS ({scan_sql} WHERE {snapshot.pending_filter}),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _rank
          FROM ({candidates_sql}))
        SELECT {columns} FROM base LEFT ANTI JOIN pending USING ({keys}) WHERE {IS_NOT_DELETED}
        UNION ALL
        SELECT {columns} FROM ranked WHERE _rank = 1 AND {IS_NOT_DELETED}"""

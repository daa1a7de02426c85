"""Crawl folders of CSV files and register them as catalog tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tidetable.operators.merge import SYSTEM_COLUMNS
from tidetable.scratch import materialize, temporary_path
from tidetable.session import run_concurrently
from tidetable.sources import csv_files
from tidetable.sources.literal import create_dataframe
from tidetable.table import KeyedTable, TableSpec
from tidetable.table.files import WRITE

_NAME_MAPPING_SCHEMA = (
    "folder string, col_name string, table_name string, table_column string"
)


def crawl(lines_df: DataFrame, database: str, target_path: str) -> DataFrame:
    """Infer each folder's schema, write its rows under ``target_path``, and register the table.

    Columns are named after their headers and tables after their folders, subject to catalog naming
    rules. Only names that would collide in SQL, such as ``City`` and ``city``, get a suffix.

    Rerunning refreshes the tables and their catalog entries. Returns the ``infer_columns`` result
    with the ``table_name`` and ``table_column`` to query. ``lines_df`` is scanned multiple times,
    so materialize it first.
    """
    spark = lines_df.sparkSession
    with temporary_path(spark, "crawl") as temp_path:
        headers_df = materialize(csv_files.get_file_headers(lines_df), temp_path)
        large_files_df = materialize(csv_files.find_large_files(lines_df), temp_path)
        inferred_df = materialize(
            csv_files.infer_columns(lines_df, headers_df, large_files_df)
        )
        folder_schemas: dict[str, dict[str, str]] = defaultdict(dict)
        for folder, _, name, data_type in sorted(
            inferred_df.select("folder", "position", "col_name", "col_type").collect()
        ):
            folder_schemas[folder][name] = data_type
        valid_names_first = sorted(
            folder_schemas, key=lambda folder: folder != _sanitize_table_name(folder)
        )
        table_names = resolve_name_collisions(
            {folder: _sanitize_table_name(folder) for folder in valid_names_first}
        )

        def write_table(folder: str) -> tuple[KeyedTable, dict[str, str]]:
            columns = folder_schemas[folder]
            table = KeyedTable.create(
                spark, f"{target_path}/{table_names[folder]}", TableSpec()
            )
            existing_first = sorted(
                columns, key=set(table.schema.names).__contains__, reverse=True
            )
            column_mapping = resolve_name_collisions(
                dict(zip(existing_first, existing_first)), [*SYSTEM_COLUMNS, WRITE]
            )
            folder_dfs = (
                csv_files.filter_by_folder(df, folder) for df in (lines_df, headers_df)
            )
            valid_df = csv_files.split_lines(*folder_dfs, large_files_df).filter(
                "is_good"
            )
            df = valid_df.select(*csv_files.cast_fields(columns))
            table.bulk_insert(df.toDF(*map(column_mapping.get, columns)))
            return table, column_mapping

        mapping_rows = []
        for folder, (table, column_mapping) in zip(
            folder_schemas, run_concurrently(spark, write_table, folder_schemas)
        ):
            table.register(f"{database}.{table_names[folder]}")
            mapping_rows += (
                (folder, header, table_names[folder], name)
                for header, name in column_mapping.items()
            )
    return inferred_df.join(
        create_dataframe(spark, mapping_rows, _NAME_MAPPING_SCHEMA),
        ["folder", "col_name"],
    )


def resolve_name_collisions(
    preferred_names: Mapping[str, str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map original to preferred names, adding a stable suffix on case-insensitive collisions."""
    used_names = {name.lower() for name in reserved}
    resolved_names = {}
    for original, name in preferred_names.items():
        while name.lower() in used_names:
            name += f"_{hashlib.sha256(original.encode()).hexdigest()[:6]}"
        used_names.add(name.lower())
        resolved_names[original] = name
    return resolved_names


def _sanitize_table_name(folder: str) -> str:
    return re.sub("[^a-z0-9_]+", "_", folder.lower()).strip("_") or "unnamed"

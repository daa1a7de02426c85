"""A table's Parquet folders: ``data/_write=<version>_<unique>/[<column>=<value>/]``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidetable.filesystem import Folder
from tidetable.functions.sql_text import identifier, quote_identifiers, literal
from tidetable.operators.merge import COMMIT_TIME, OP, SYSTEM_COLUMNS, VERSION
from tidetable.sources.literal import create_empty_dataframe
from tidetable.table.columns import SchemaVersion
from tidetable.table.state import TableState

WRITE = "_write"
SYSTEM_FIELDS = (
    StructField(OP, StringType()),
    StructField(VERSION, LongType()),
    StructField(COMMIT_TIME, StringType()),
)


def with_system_fields(schema: StructType) -> StructType:
    """Return the schema with the system columns appended."""
    return StructType([*schema, *SYSTEM_FIELDS])


def build_scan_schema(state: TableState) -> StructType:
    """Build the read schema for scanning any of the table's folders."""
    return with_system_fields(state.file_schema).add(WRITE, StringType())


def partition_label_expr(partition_by: Sequence[str]) -> str:
    """Return SQL for a string identifying a row's partition. Filters on it prune partitions."""
    return f"to_json(struct({quote_identifiers(partition_by)}), map('timeZone', 'UTC'))"


class TableFiles:
    """Writes and scans a table's data folders. Folders are immutable once written."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, f"{table_path}/data")

    def new_folder(self, version: int) -> str:
        """Generate a unique folder name for rows written at ``version``."""
        return f"{version}_{self.root.fresh_name()}"

    def new_successor(self, folder: str) -> str:
        """Generate a unique name for a folder's trimmed copy, encoding its version and source."""
        return f"{self.new_folder(_parse_folder_version(folder))}{_folder_hash_suffix(folder)}"

    def superseded(self) -> set[str]:
        """Return the folders for which a successor exists in storage."""
        folders = self.versions_by_folder()
        suffixes = {folder[folder.rfind("_") :] for folder in folders}
        return {folder for folder in folders if _folder_hash_suffix(folder) in suffixes}

    def path_of(self, folder: str) -> str:
        """Return a folder's full path."""
        return f"{self.root.path}/{WRITE}={folder}"

    def ensure(self, folder: str) -> None:
        """Ensure a folder exists, even if no rows were written to it."""
        Folder(self.spark, self.path_of(folder)).create()

    def size_of(self, folder: str) -> int:
        """Return a folder's size in bytes, or 0 if an empty write didn't create it."""
        name = f"{WRITE}={folder}"
        return self.root.size_of(name) if self.root.has(name) else 0

    def versions_by_folder(self) -> dict[str, int]:
        """Map every folder in storage, committed or not, to the version it was written for."""
        prefix = f"{WRITE}="
        folders = [
            name.removeprefix(prefix) for name in self.root.names() if prefix in name
        ]
        return {folder: _parse_folder_version(folder) for folder in folders}

    def remove_if_own(self, folder: str) -> bool:
        """Remove a folder if this instance wrote it."""
        return self.root.remove_if_own(f"{WRITE}={folder}")

    def write(
        self, rows: DataFrame, state: TableState, version: int, **options: int | str
    ) -> tuple[str, int]:
        """Write rows in a version's schema without repartitioning. Return the folder and size."""
        folder = self.new_folder(version)
        output_df = to_file_columns(
            rows, state.columns_at(version), state.spec.partition_by
        )
        writer = output_df.write.options(**options).partitionBy(
            *state.spec.partition_by
        )
        writer.parquet(self.path_of(folder))
        return folder, self.size_of(folder)

    def scan(self, state: TableState, folders: Iterable[str]) -> DataFrame:
        """Read the given folders using physical column names."""
        paths = [self.path_of(folder) for folder in folders]
        if not paths:
            return create_empty_dataframe(self.spark, build_scan_schema(state))
        reader = self.spark.read.schema(build_scan_schema(state)).option(
            "basePath", self.root.path
        )
        return reader.parquet(*paths)


def to_file_columns(
    rows: DataFrame, columns: SchemaVersion, partition_by: Sequence[str]
) -> DataFrame:
    """Conform rows to a schema and rename the columns to their physical names."""
    rows = rows.to(with_system_fields(columns.schema))
    for name in partition_by:
        if columns.schema[name].dataType == StringType():
            # Partition paths cannot distinguish an empty string from null.
            error_message = literal(f"partition column {name} holds empty text")
            rows = rows.filter(
                f"IF({identifier(name)} = '', raise_error({error_message}), true)"
            )
    select_exprs = (
        f"{identifier(name)} AS {identifier(physical_name)}"
        for name, physical_name in columns.stored_as.items()
    )
    return rows.selectExpr(*select_exprs, *SYSTEM_COLUMNS)


def from_file_columns(scan_df: DataFrame, columns: SchemaVersion) -> DataFrame:
    """Convert scanned rows to a schema's logical column names and types."""
    select_exprs = (
        f"{identifier(physical_name)} AS {identifier(name)}"
        for name, physical_name in columns.stored_as.items()
    )
    return scan_df.selectExpr(*select_exprs, *SYSTEM_COLUMNS).to(
        with_system_fields(columns.schema)
    )


def _parse_folder_version(folder: str) -> int:
    return int(folder.partition("_")[0])


def _folder_hash_suffix(folder: str) -> str:
    return f"_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"

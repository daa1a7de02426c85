"""Incrementally upsert CSV files into a keyed table, processing each file exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StructType

from tidetable.functions.sql_text import identifier
from tidetable.scratch import materialize, temporary_path
from tidetable.sources import csv_files
from tidetable.table import Conflict, KeyedTable, Progress, TableSpec

LineReader = Callable[[list[str]], DataFrame]

# Lineage columns that record each row's source file and line.
FILE_PATH, LINE_NO = "_file_path", "_line_no"

_QUARANTINE_SCHEMA = "file_path string, line_no bigint, reason string, line_text string"


class CsvIngest:
    """Ingest CSV files into a keyed table, with a file manifest and a quarantine for bad lines.

    ``columns`` maps header names to types. For each key, the row with the highest ``order_by`` is
    kept, with ties broken by highest file path and line number, so arrival order doesn't matter.
    Each run first commits its files to the manifest. Table and quarantine commits are tagged with
    the run number, so the next run can resume a crashed one without duplicating writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Mapping[str, str],
        keys: Sequence[str],
        order_by: Sequence[str],
        table_path: str,
        quarantine_path: str,
        name: str | None = None,
    ) -> None:
        def create_table(path: str, spec: TableSpec, schema: str) -> KeyedTable:
            return KeyedTable.create(spark, path, spec, StructType.fromDDL(schema))

        self._columns = columns
        table_columns = {**columns, FILE_PATH: "string", LINE_NO: "bigint"}
        schema = ", ".join(
            f"{identifier(column)} {data_type}"
            for column, data_type in table_columns.items()
        )
        spec = TableSpec(
            (*keys,), (*order_by, FILE_PATH, LINE_NO), conflict=Conflict.ORDERING
        )
        self.table = create_table(table_path, spec, schema)
        self.quarantine = create_table(quarantine_path, TableSpec(), _QUARANTINE_SCHEMA)
        self._taken = create_table(
            f"{table_path}/files", TableSpec(), "file_path string"
        )
        if name:
            self.table.register(name)

    def run_on_folder(self, root: str) -> None:
        """Ingest new files under ``root``. Previously ingested files are not opened."""
        spark = self.table.spark
        self.run(
            csv_files.list_files(spark, root),
            partial(csv_files.read_lines, spark, root),
        )

    def run(self, files_df: DataFrame, read_lines: LineReader) -> None:
        """Ingest each ``file_path`` not yet in the manifest, loading it with ``read_lines``."""
        self._finish_last_run(read_lines)
        new_files_df = files_df.select("file_path").subtract(
            self._taken.read().select("file_path")
        )
        self._taken.insert(
            new_files_df, progress=Progress("listed", self._taken.state.next_version)
        )
        self._finish_last_run(read_lines)

    def _finish_last_run(self, read_lines: LineReader) -> None:
        run_progress = Progress("run", self._taken.version)
        if not self._taken.state.commits or self._taken.has_reached(run_progress):
            return
        pending_files = (
            self._taken.written_after(run_progress.position - 1)
            .select("file_path")
            .collect()
        )
        with temporary_path(self.table.spark, "csv-ingest") as temp_path:
            lines_df = materialize(
                read_lines([row.file_path for row in pending_files]), temp_path
            )
            parsed_df = materialize(self._judged(lines_df), temp_path)
            valid_df = parsed_df.filter("reason IS NULL").selectExpr(
                "row.*", f"file_path AS {FILE_PATH}", f"line_no AS {LINE_NO}"
            )
            self.table.upsert(valid_df, progress=run_progress)
            self.quarantine.insert(
                parsed_df.filter("reason IS NOT NULL").drop("row"),
                progress=run_progress,
            )
        self._taken.mark(run_progress)

    def _judged(self, lines_df: DataFrame) -> DataFrame:
        reason = when(~col("is_good"), "bad_line")
        for key in self.table.spec.keys:
            reason = reason.when(col("row")[key].isNull(), f"missing_{key}")
        return (
            csv_files.split_lines(lines_df, csv_files.get_file_headers(lines_df))
            .withColumn("row", struct(*csv_files.cast_fields(self._columns)))
            .withColumn("reason", reason)
            .withColumn("line_text", expr("IF(reason IS NULL, NULL, line_text)"))
            .select("file_path", "line_no", "reason", "line_text", "row")
        )

"""Read directories of CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files, by position. These functions work on raw lines
(``file_path``, ``line_no``, ``line_text``) and map each file's fields using its own header.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
)

from tidetable.filesystem import Folder
from tidetable.functions.csv_text import TYPE_PATTERNS, split_line, parse_typed_value
from tidetable.operators.skew import find_hot_keys, salted_join

FILE_FOLDER_EXPR = "substring_index(file_path, '/', 1)"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each ``file_path`` relative to ``root``, without opening any files."""
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files.select(_relative_path(spark, root))


def read_lines(
    spark: SparkSession, root: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read lines from all files under ``root``, or those listed in ``only``, with relative paths.

    Large files are read in parallel blocks. ``line_no`` starts at 1 in each file and increases
    monotonically, with gaps between blocks.
    """
    lines = spark.read.text(root, recursiveFileLookup=True)
    path = _relative_path(spark, root)
    block_window = Window.partitionBy("file_path", "block_start").orderBy("read_order")
    return (
        (lines if only is None else lines.filter(path.isin([*only])))
        .select(
            path,
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
        .withColumn("line_no", col("block_start") + row_number().over(block_window))
        .select("file_path", "line_no", "line_text")
    )


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Filter lines to one folder, using a predicate that is pushed down to the scan."""
    path = col("file_path")
    return lines.filter(path.startswith(f"{folder}/") | (path == folder))


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``folder``, ``header_line`` and ``header`` (its parsed first line)."""
    return (
        lines.groupBy("file_path")
        .agg(expr("min(struct(line_no, line_text)) AS first"))
        .select(
            "file_path",
            expr(f"{FILE_FOLDER_EXPR} AS folder"),
            expr("first.line_no AS header_line"),
            split_line(col("first.line_text")).alias("header"),
        )
    )


def split_lines(
    lines: DataFrame, headers: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Parse the data lines, adding ``folder``, ``header``, ``fields`` and ``is_good``.

    ``is_good`` is true if a line is well-formed and has as many fields as its header.
    ``hot_keys`` is the output of ``find_large_files``.
    """
    return (
        salted_join(lines, headers, ["file_path"], "inner", ["line_no"], hot_keys)
        .filter("line_no > header_line")
        # A one-row generator keeps Catalyst from splitting the line again for each filter.
        .withColumn("fields", explode(array(split_line(col("line_text")))))
        .withColumn(
            "is_good", expr("(array_size(fields) = array_size(header)) <=> true")
        )
    )


def find_large_files(lines: DataFrame) -> DataFrame:
    """Find files with enough lines to skew a join on ``file_path``."""
    return find_hot_keys(lines, ["file_path"], ["line_no"])


def cast_fields(columns: Mapping[str, str]) -> list[Column]:
    """Build expressions that extract the named fields from ``split_lines`` output and cast them.

    A value is null if its file lacks the column or it doesn't match the format of its type.
    """

    def raw_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    return [
        parse_typed_value(raw_field(name), dtype).alias(name)
        for name, dtype in columns.items()
    ]


def parse_table(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse the valid lines into a typed DataFrame using ``cast_fields``."""
    return (
        split_lines(lines, get_file_headers(lines))
        .filter("is_good")
        .select(*cast_fields(columns))
    )


def infer_columns(
    lines: DataFrame, headers: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Infer the type and count the non-null values of each column in each folder.

    The inferred type is the first that matches all values. ``row_count`` is the folder's number of
    valid lines, and ``position`` is the column's lowest index in any of its headers.
    """
    valid = (
        split_lines(lines, headers, hot_keys)
        .filter("is_good")
        .select("folder", "header", "fields")
    )
    # Include headers as rows with null fields, so columns without values are also detected.
    combined = valid.unionByName(headers.select("folder", "header"), True)
    cells = combined.selectExpr(
        "*", "posexplode(header) AS (position, name)"
    ).selectExpr(
        "folder",
        "position",
        "IF(array_position(header, name) = position + 1, name, NULL) AS col_name",
        "get(fields, position) AS value",
        "fields IS NOT NULL AND position = 0 AS opens_line",
    )
    value = col("value")
    type_cases = " ".join(
        f"WHEN `{dtype}` = value_count THEN '{dtype}'" for dtype in TYPE_PATTERNS
    )
    return (
        cells.groupBy("folder", "col_name")
        .agg(
            count(value).alias("value_count"),
            count_if("opens_line").alias("lines"),
            F.min("position").alias("position"),
            *(
                count(parse_typed_value(value, dtype)).alias(dtype)
                for dtype in TYPE_PATTERNS
            ),
        )
        .selectExpr(
            "folder",
            "col_name",
            f"CASE WHEN value_count = 0 THEN 'string' {type_cases} ELSE 'string' END AS col_type",
            "value_count",
            "sum(lines) OVER (PARTITION BY folder) AS row_count",
            "position",
        )
        .filter("col_name IS NOT NULL")
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    depth = len([part for part in Folder(spark, root).path.split("/") if part])
    path_expr = rf"regexp_replace(_metadata.file_path, '^([^/]+/+){{{depth}}}', '')"
    return expr(f"url_decode(replace({path_expr}, '+', '%2B'))").alias("file_path")

"""CSV export that round-trips every value losslessly."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType, StructType

from tidetable.filesystem import Folder
from tidetable.functions.sql_text import identifier

# Quotes are escaped by doubling, whitespace is preserved, and timestamps keep microseconds.
# Null is written as an empty field, and an empty string as a quoted empty field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable and are read by a single task, so limit their size.
ROWS_PER_FILE = 2_000_000
_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|part-\d+-[-0-9a-f]+\.csv")


def stringify_array_columns(df: DataFrame, separator: str = ",") -> DataFrame:
    """Join each array column's non-null elements into a string. Null arrays stay null."""
    return df.withColumns(
        {
            field.name: array_join(
                col(identifier(field.name)).cast("array<string>"), separator
            )
            for field in df.schema
            if isinstance(field.dataType, ArrayType)
        }
    )


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write CSV files with headers to a new directory, or overwrite an export if ``replace``.

    A directory that contains anything other than export files is never overwritten.
    """
    if replace and not all(
        map(_EXPORT_FILE_PATTERN.fullmatch, Folder(df.sparkSession, path).names())
    ):
        raise FileExistsError(f"{path} holds more than an earlier export")
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite" if replace else "errorifexists")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # The reader replaces empty fields with nullValue, then converts any matching string to null.
    # A unique sentinel keeps quoted empty strings from being read as null.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)

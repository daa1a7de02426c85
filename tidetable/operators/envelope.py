"""Parse binary stream records into typed rows and change events.

A payload is normally a JSON envelope with the source row under ``data`` and the CDC metadata under
``metadata``. All transformations are row-level and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, get, lit, lower, when
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidetable.functions.csv_text import split_line
from tidetable.functions.json_text import extract_objects
from tidetable.functions.sql_text import identifier
from tidetable.functions.times import parse_instant

# Maps each output metadata column to its field name and type in the JSON envelope.
METADATA = {
    "meta_timestamp": StructField("timestamp", StringType()),
    "record_type": StructField("record-type", StringType()),
    "operation": StructField("operation", StringType()),
    "partition_key_type": StructField("partition-key-type", StringType()),
    "schema_name": StructField("schema-name", StringType()),
    "table_name": StructField("table-name", StringType()),
    "transaction_id": StructField("transaction-id", LongType()),
}
OPERATIONS = ("load", "insert", "update", "delete")
SOURCE_TABLE = ("schema_name", "table_name")
CHANGE_KEY = (*SOURCE_TABLE, "id")
ID_ONLY = StructType().add("id", LongType())

_CHANGE_METADATA = ("meta_timestamp", "operation", *SOURCE_TABLE, "transaction_id")


class SourceTable(NamedTuple):
    """A table in the source database."""

    schema_name: str
    table_name: str

    @classmethod
    def parse(cls, name: str) -> SourceTable:
        """Parse a qualified ``schema.table`` name."""
        schema_name, separator, table_name = name.partition(".")
        if not separator:
            raise ValueError(f"expected schema.table, got {name!r}")
        return cls(schema_name, table_name)

    def __str__(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


def decode_payload(records: DataFrame) -> DataFrame:
    """Decode ``data`` as UTF-8 into ``record``, replacing invalid sequences with U+FFFD."""
    return records.selectExpr("*", "make_valid_utf8(string(data)) AS record")


def parse_envelope(
    records: DataFrame,
    row_schema: StructType = ID_ONLY,
    metadata: Sequence[str] = (*METADATA,),
) -> DataFrame:
    """Parse JSON into a ``malformed`` flag, a ``row`` struct and the requested metadata columns.

    Reads the string column ``record``, decoding it from ``data`` if it is missing. Request only
    the fields you need, as the parser skips the rest.
    """
    if "record" not in records.columns:
        records = decode_payload(records)
    metadata_schema = StructType([METADATA[name] for name in metadata])
    parsed = extract_objects(
        records, "record", {"data": row_schema, "metadata": metadata_schema}
    )
    return parsed.selectExpr(
        "* EXCEPT (parsed)",
        "parsed IS NULL AS malformed",
        "parsed.data AS row",
        *(
            f"parsed.metadata.{identifier(METADATA[name].name)} AS {name}"
            for name in metadata
        ),
    )


def flatten_envelope(envelopes: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns."""
    return envelopes.selectExpr("* EXCEPT (row)", "row.*")


def has_non_null_fields(names: Sequence[str]) -> Column:
    """Check that the named fields of ``row`` are all non-null. Empty strings are allowed."""
    return expr(
        " AND ".join(f"row.{identifier(name)} IS NOT NULL" for name in names) or "true"
    )


def parse_complete_rows(records: DataFrame, row_schema: StructType) -> DataFrame:
    """Return ``seq``, the row fields and ``operation`` for events with no null row fields."""
    envelopes = parse_envelope(records, row_schema, ["operation"])
    return envelopes.filter(has_non_null_fields(row_schema.names)).select(
        "seq", "row.*", "operation"
    )


def reject_reason(required_fields: Sequence[str]) -> Column:
    """Return a parsed record's first rejection reason, or null if it has all required fields."""
    reason = (
        when(col("malformed"), "malformed")
        .when(has_non_null_fields(required_fields), None)
        .when(col("record_type") == "control", "control")
    )
    for name in required_fields:
        reason = reason.when(col("row")[name].isNull(), f"missing_{name}")
    return reason


def read_changes(
    records: DataFrame,
    row_schema: StructType = ID_ONLY,
    source: SourceTable | None = None,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the valid change events, optionally filtered to one source table.

    A valid event has a source table, a non-null key, a parseable ``event_time`` and an operation
    in ``OPERATIONS`` (case-insensitive). ``operation`` is normalized to lowercase.
    """
    is_valid = has_non_null_fields(keys) & col("operation").isin(*OPERATIONS)
    if source:
        records = records.filter(_may_contain(records, source.table_name))
        is_valid &= col("schema_name") == source.schema_name
        is_valid &= col("table_name") == source.table_name
    return (
        parse_envelope(records, row_schema, _CHANGE_METADATA)
        .withColumn("operation", lower("operation"))
        .withColumn("event_time", parse_instant(col("meta_timestamp")))
        .filter(is_valid)
        .filter(
            "schema_name IS NOT NULL AND table_name IS NOT NULL AND event_time IS NOT NULL"
        )
        .drop("malformed", "meta_timestamp")
    )


def is_delete() -> Column:
    """Check whether a change event is a delete."""
    return expr("operation = 'delete'")


def payload_digest() -> Column:
    """Return the payload's SHA-256, used to detect duplicate events without shuffling payloads."""
    return expr("unhex(sha2(data, 256))")


def parse_csv_payloads(records: DataFrame, line_schema: StructType) -> DataFrame:
    """Parse single-line CSV payloads into typed columns and a ``bad_line`` flag.

    A line is flagged and all its fields are set to null if it has malformed quoting, the wrong
    number of fields, or a non-empty field that cannot be cast to its type.
    """
    fields = col("_fields")
    is_valid = array_size(fields).eqNullSafe(len(line_schema))
    parsed_cols = {}
    for index, field in enumerate(line_schema):
        raw_value = get(fields, index)
        value = raw_value.try_cast(field.dataType)
        if isinstance(field.dataType, IntegralType):
            value = when(raw_value.rlike(r"\A-?\d+\z"), value)
        if not isinstance(field.dataType, StringType):
            is_valid &= raw_value.isNull() | value.isNotNull()
        parsed_cols[field.name] = when(~col("bad_line"), value)
    return (
        decode_payload(records)
        .withColumn("_fields", split_line(col("record")))
        .withColumn("bad_line", ~is_valid)
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def _may_contain(records: DataFrame, table_name: str) -> Column:
    """Build a cheap substring prefilter to avoid parsing most records from other tables.

    There are no false negatives: an identifier appears verbatim in JSON unless it uses Unicode
    escapes, and records containing those always pass.
    """
    if not table_name.isidentifier():
        return lit(True)
    text = col("record" if "record" in records.columns else "data").cast("string")
    return text.contains(f'"{table_name}"') | text.contains("\\u")

"""Create typed DataFrames from small collections of in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

# Python types that each Spark type accepts without silent coercion; Arrow validates the rest.
_PYTHON_TYPES = (
    (IntegralType, (int,)),
    ((FloatType, DoubleType), (int, float)),
    (StringType, (str,)),
    (BooleanType, (bool,)),
)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, raising ``ValueError`` on a schema mismatch.

    Rows are transferred via Arrow, so Spark knows their size and needs no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    for row in rows:
        if len(row) != len(schema) or not all(map(_matches_field_type, row, schema)):
            raise ValueError(f"row {row!r} doesn't fit {schema.simpleString()}")
    try:
        records = [dict(zip(schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    except (pa.ArrowException, OverflowError) as error:
        raise ValueError(f"rows don't fit {schema.simpleString()}: {error}") from error
    return spark.createDataFrame(arrow_table, schema)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.range(0).limit(0).select().to(schema.toNullable())


def _matches_field_type(value: object, field: StructField) -> bool:
    if value is None:
        return field.nullable
    return all(
        type(value) in types
        for dtype, types in _PYTHON_TYPES
        if isinstance(field.dataType, dtype)
    )

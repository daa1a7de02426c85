"""Schema evolution: merge and compare schemas, and align DataFrames to a common schema.

Column names are matched case-insensitively, as in Spark. Only widening type changes are allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    ByteType(): (ShortType(), IntegerType(), LongType(), DoubleType()),
    ShortType(): (IntegerType(), LongType(), DoubleType()),
    IntegerType(): (LongType(), DoubleType()),
    FloatType(): (DoubleType(),),
}
_MAX_DECIMAL_DIGITS = 38


class SchemaError(ValueError):
    """Raised when a schema change could lose or misinterpret data."""


class ColumnChange(NamedTuple):
    """A column difference between two schemas. The type is ``None`` where the column is absent."""

    col_name: str
    change_kind: str
    old_type: str | None
    new_type: str | None


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the narrowest common schema, with stored fields first and new fields appended."""
    merged = {field.name.lower(): (field.name, field.dataType) for field in stored}
    for field in incoming:
        name, stored_type = merged.get(field.name.lower(), (field.name, field.dataType))
        try:
            merged[name.lower()] = (name, merge_types(stored_type, field.dataType))
        except SchemaError as error:
            raise SchemaError(f"{name}: {error}") from None
    return StructType([StructField(name, dtype) for name, dtype in merged.values()])


def merge_types(first: DataType, second: DataType) -> DataType:
    """Return the narrowest lossless common type, merging nested types recursively."""
    match first, second:
        case StructType(), StructType():
            return merge_schemas(first, second)
        case ArrayType(), ArrayType():
            return ArrayType(merge_types(first.elementType, second.elementType))
        case MapType(), MapType():
            return MapType(
                merge_types(first.keyType, second.keyType),
                merge_types(first.valueType, second.valueType),
            )
        case DecimalType(), DecimalType():
            scale = max(first.scale, second.scale)
            precision = scale + max(
                first.precision - first.scale, second.precision - second.scale
            )
            if precision <= _MAX_DECIMAL_DIGITS:
                return DecimalType(precision, scale)
    if second in (first, NullType()) or first in _WIDER_TYPES.get(second, ()):
        return first
    if second in _WIDER_TYPES.get(first, ()):
        return second
    raise SchemaError(
        f"no type holds both {first.simpleString()} and {second.simpleString()}"
    )


def align_schemas(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Cast both DataFrames to their merged schema, filling missing fields with nulls."""
    if stored.schema == incoming.schema:
        return stored, incoming
    schema = merge_schemas(merge_schemas(StructType(), stored.schema), incoming.schema)
    return stored.to(schema), incoming.to(schema)


def diff_schemas(old: StructType, new: StructType) -> list[ColumnChange]:
    """Return the top-level column additions, removals and type changes."""
    old_types = {field.name: field.dataType.simpleString() for field in old}
    new_types = {field.name: field.dataType.simpleString() for field in new}
    return [
        ColumnChange(
            name,
            (
                "added"
                if name not in old_types
                else "removed" if name not in new_types else "retyped"
            ),
            old_types.get(name),
            new_types.get(name),
        )
        for name in old_types | new_types
        if old_types.get(name) != new_types.get(name)
    ]

"""Flatten nested columns for tools that only support flat schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tidetable.functions.sql_text import identifier, literal


def explode_leaf_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode nested columns into one row per non-null struct field, casting values to strings.

    Each of ``columns`` must be a struct, an array of structs or a map with struct values. ``slot``
    is the zero-based array index, the map key, or an empty string for a plain struct.
    """
    leaves_sql = ", ".join(
        _leaf_values_sql(name, df.schema[name].dataType) for name in columns
    )
    exploded = df.selectExpr(*map(identifier, keys), f"inline(concat({leaves_sql}))")
    return exploded.filter("field_value IS NOT NULL")


def _leaf_values_sql(col_name: str, dtype: DataType) -> str:
    """Build SQL for an array of a column's leaf values. The array itself is never null."""

    def fields_sql(struct_type: StructType, value: str, slot: str) -> str:
        entries = (
            f"""struct({literal(col_name)} AS section, string({slot}) AS slot,
                {literal(name)} AS field_name, string({value}.{identifier(name)}) AS field_value)"""
            for name in struct_type.names
        )
        return f"array({', '.join(entries)})"

    column = identifier(col_name)
    match dtype:
        case StructType():
            return fields_sql(dtype, column, "''")
        case ArrayType(elementType=StructType() as item):
            expr = f"transform({column}, (item, place) -> {fields_sql(item, 'item', 'place')})"
        case MapType(valueType=StructType() as item):
            expr = f"transform(map_entries({column}), e -> {fields_sql(item, 'e.value', 'e.key')})"
        case _:
            raise TypeError(f"{col_name} holds no structs: {dtype.simpleString()}")
    return f"coalesce(flatten({expr}), array())"

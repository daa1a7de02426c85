"""Cast key columns to a table's types and derive partition columns from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructType

from tidetable.functions.sql_text import identifier
from tidetable.operators.evolution import merge_types
from tidetable.table.spec import TableSpec


def cast_keys(keys_df: DataFrame, spec: TableSpec, schema: StructType) -> DataFrame:
    """Select the key columns, cast to the table's types. Invalid or lossy casts produce null."""

    def cast_key(name: str) -> Column:
        key = col(identifier(name))
        source_type = keys_df.select(identifier(name)).schema[0].dataType
        if name not in schema.names or source_type == schema[name].dataType:
            return key.alias(name)
        cast_col = key.try_cast(schema[name].dataType)
        is_lossless = (
            lit(True)
            if source_type == StringType()
            else cast_col.try_cast(source_type) == key
        )
        return when(is_lossless, cast_col).alias(name)

    return keys_df.select(*map(cast_key, spec.keys))


def with_key_partitions(
    df: DataFrame, spec: TableSpec, schema: StructType
) -> DataFrame:
    """Add the key-derived partition columns, first widening the keys to the table's types."""
    if not spec.key_partitions:
        return df
    widened_keys = {
        name: col(identifier(name)).cast(
            merge_types(schema[name].dataType, field.dataType)
        )
        for field in df.schema
        if (name := field.name) in spec.keys and name in schema.names
    }
    df = df.withColumns(widened_keys)
    # Raises if an expression uses a non-key column, since rows could silently change partition.
    df.select(*map(identifier, spec.keys)).selectExpr(*spec.key_partitions.values())
    return df.withColumns(
        {name: F.expr(expr) for name, expr in spec.key_partitions.items()}
    )

"""Property-based and unit tests for schema merging and drift detection."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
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
    StringType,
    StructField,
    StructType,
)

from tidetable.operators.evolution import SchemaError, merge_types, diff_schemas

SCALAR_TYPES = [
    ByteType(),
    IntegerType(),
    LongType(),
    FloatType(),
    DoubleType(),
    StringType(),
    DecimalType(9, 2),
    DecimalType(5, 4),
    DecimalType(38, 0),
]
TYPE_STRATEGY = st.recursive(
    st.sampled_from(SCALAR_TYPES),
    lambda children: children.map(ArrayType)
    | children.map(lambda value_type: MapType(StringType(), value_type))
    | st.dictionaries(st.sampled_from("abc"), children, min_size=1).map(
        lambda fields: StructType([StructField(*field) for field in fields.items()])
    ),
    max_leaves=4,
)


def merged(first: DataType, second: DataType) -> DataType | None:
    try:
        return merge_types(first, second)
    except SchemaError:
        return None


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TYPE_STRATEGY, TYPE_STRATEGY)
def test_compatibility_is_symmetric_and_merge_returns_common_supertype(first, second):
    supertype = merged(first, second)
    assert (supertype is None) == (merged(second, first) is None)
    assert (
        supertype is None
        or merged(supertype, first) == merged(supertype, second) == supertype
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (IntegerType(), LongType(), LongType()),
        (DoubleType(), IntegerType(), DoubleType()),
        (DecimalType(9, 2), DecimalType(5, 4), DecimalType(11, 4)),
        (StringType(), NullType(), StringType()),
        (LongType(), DoubleType(), None),
        (IntegerType(), StringType(), None),
        (DecimalType(38, 0), DecimalType(5, 4), None),
    ],
)
def test_merge_allows_only_lossless_widening(first, second, expected):
    assert merged(first, second) == expected


def test_diff_schemas_reports_added_removed_and_retyped_columns():
    old_schema = (
        StructType().add("id", "string").add("age", "integer").add("desk", "string")
    )
    new_schema = StructType().add("zone", "date").add("age", "long").add("id", "string")
    assert sorted(diff_schemas(old_schema, new_schema)) == [
        ("age", "retyped", "int", "bigint"),
        ("desk", "removed", "string", None),
        ("zone", "added", None, "date"),
    ]

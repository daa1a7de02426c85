"""Strict parsing of JSON objects.

On its own, ``from_json`` ignores trailing content after the first value, cannot distinguish a
syntax error from a type mismatch, keeps an earlier value when a duplicate key has the wrong type,
and converts fractional numbers to doubles before storing them in string fields. To avoid this:

* The text is wrapped as ``{"items": [<text>], "token": <token>}`` before parsing. The result has a
  one-element array and the sentinel token only if the text is exactly one JSON value.
* The few records that this fast path flags as corrupt, or whose numbers it may have reformatted,
  are parsed again as variants. This slow path determines whether the JSON is well formed, the type
  of each key's last value, and the original formatting of numbers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    schema_of_variant,
    substring,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidetable.functions.sql_text import identifier, literal
from tidetable.session import JSON_SETTINGS

logger = logging.getLogger(__name__)

# Random, so that input cannot close the wrapper and forge the sentinel.
_SENTINEL_TOKEN = uuid.uuid4().hex[:16]
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'complaint')"
)
# Variant types compatible with each declared field type.
_COMPATIBLE_VARIANT_TYPES = (
    (IntegralType, "^BIGINT"),
    (FractionalType, "^(BIGINT|DECIMAL|DOUBLE)"),
    (BooleanType, "^BOOLEAN"),
    (ArrayType, "^ARRAY"),
    ((StructType, MapType), "^OBJECT"),
    (DataType, "."),
)
# Matches the string form of a number that was converted to a double.
_FORMATTED_DOUBLE_PATTERN = r'^(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")$'
# Matches numeric members whose original formatting a variant might not preserve.
_SPECIAL_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?\d{19}|-?\d++[.eE])'
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'


def extract_objects(
    df: DataFrame, json_column: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Extract the nested objects declared in ``schemas`` from the JSON in ``json_column``.

    Adds ``parsed``, a struct with one nested struct per entry of ``schemas``. It is null unless the
    input is exactly one well-formed object. A missing or wrongly typed field becomes null without
    affecting other fields, and duplicate keys use the last value. Bad input never fails the job.
    """
    _enable_lenient_json_parsing(df.sparkSession)
    json_column = identifier(json_column)
    document_schema = StructType(
        [StructField(name, schema) for name, schema in schemas.items()]
    )
    wrapper_schema = StructType().add("items", ArrayType(document_schema))
    wrapper_schema.add("token", StringType()).add("complaint", StringType())

    starts_with_brace = (
        rf"startswith({json_column}, '{{') OR {json_column} RLIKE r'\A\s+\{{'"
    )
    fast_path_sql = f"from_json({_wrap_with_sentinel(json_column)}, {literal(wrapper_schema.json())}, {_STRICT_OPTIONS})"
    parsed_sql = _let(
        "_quick",
        f"IF({starts_with_brace}, {fast_path_sql}, NULL)",
        f"""CASE WHEN _quick.complaint IS NOT NULL OR {_may_have_reformatted_numbers(document_schema)}
                 THEN {_parse_with_variant_validation(json_column, document_schema)}
                 WHEN _quick.token = '{_SENTINEL_TOKEN}' AND size(_quick.items) = 1
                 THEN get(_quick.items, 0) END""",
    )
    # A single-row generator stops Catalyst from inlining the parse into every filter on a field.
    return df.selectExpr("*", f"explode(array({parsed_sql})) AS parsed")


def get_member_types(json_column: str, name: str) -> Column:
    """Map each member of the object ``name`` to its JSON type, such as ``number`` or ``null``.

    ``json_column`` must already have been validated by ``extract_objects``.
    """
    return transform_values(
        _members(identifier(json_column), name), lambda _, value: _get_json_type(value)
    )


def get_member_raw_values(json_column: str, name: str) -> Column:
    """Map each member of the object ``name`` to its original text, or to null if it is nested.

    ``json_column`` must already have been validated by ``extract_objects``.
    """

    def scalar_to_string(_: Column, value: Column) -> Column:
        return when(
            _get_json_type(value).isin("string", "number", "boolean"),
            value.cast("string"),
        )

    json_column = identifier(json_column)
    lossless_json = f"IF({json_column} RLIKE {literal(_SPECIAL_NUMBER_PATTERN)}, {_quote_numbers(json_column)}, {json_column})"
    return transform_values(_members(lossless_json, name), scalar_to_string)


def _members(json_expr: str, name: str) -> Column:
    return expr(
        f"try_variant_get(try_parse_json({json_expr}), {_path('$', name)}, 'map<string, variant>')"
    )


def _get_json_type(value: Column) -> Column:
    """Look up the JSON type by the first four characters of the variant's type name."""
    types_by_prefix = expr(
        "map('STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null', 'OBJE', 'object',"
        " 'ARRA', 'array', 'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number')"
    )
    return try_element_at(types_by_prefix, substring(schema_of_variant(value), 1, 4))


def _enable_lenient_json_parsing(spark: SparkSession) -> None:
    """Apply the JSON settings that ``build_session`` uses.

    Spark reads them at execution time, so the previous values cannot be restored afterwards.
    """
    for name, value in JSON_SETTINGS.items():
        if spark.conf.get(name) != value:
            logger.warning(
                "setting %s to %s for this session, to parse payloads", name, value
            )
            spark.conf.set(name, value)


def _may_have_reformatted_numbers(document_schema: StructType) -> str:
    string_values = [
        _fast_path_value(member.name, field.name)
        for member in document_schema
        for field in member.dataType
        if field.dataType == StringType()
    ]
    return " OR ".join(map(_looks_like_double, string_values)) or "false"


def _looks_like_double(value: str) -> str:
    """Match formatted doubles. The comparison skips the regex for text starting with a letter."""
    return f"({value} < ':' AND {value} RLIKE {literal(_FORMATTED_DOUBLE_PATTERN)})"


def _parse_with_variant_validation(json_expr: str, document_schema: StructType) -> str:
    """Build SQL that validates fast-path fields against a variant parse and nulls invalid ones."""

    def validate_field(member: str, field: StructField) -> str:
        value = _fast_path_value(member, field.name)
        if field.dataType == StringType():
            quoted_variant = f"try_parse_json({_quote_numbers(json_expr)})"
            raw_value = f"try_variant_get({quoted_variant}, {_path('$', member, field.name)}, 'string')"
            value = f"IF({_looks_like_double(value)}, {raw_value}, {value})"
        type_pattern = next(
            pattern
            for data_type, pattern in _COMPATIBLE_VARIANT_TYPES
            if isinstance(field.dataType, data_type)
        )
        last_value = (
            f"try_variant_get(_careful, {_path('$.items[0]', member, field.name)})"
        )
        return (
            f"IF(schema_of_variant({last_value}) RLIKE '{type_pattern}', {value}, NULL)"
        )

    def validate_member(member: StructField) -> str:
        return _named_struct_sql(
            {
                field.name: validate_field(member.name, field)
                for field in member.dataType
            }
        )

    members = _named_struct_sql(
        {member.name: validate_member(member) for member in document_schema}
    )
    is_single_value = f"""try_variant_get(_careful, '$.token', 'string') = '{_SENTINEL_TOKEN}'
        AND try_variant_get(_careful, '$.items[1]') IS NULL"""
    return _let(
        "_careful",
        f"try_parse_json({_wrap_with_sentinel(json_expr)})",
        f"IF({is_single_value}, {members}, NULL)",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _wrap_with_sentinel(json_expr: str) -> str:
    return f"""concat('{{"items":[', {json_expr}, '],"token":"{_SENTINEL_TOKEN}"}}')"""


def _quote_numbers(json_expr: str) -> str:
    return f"""regexp_replace({json_expr}, {literal(_STRING_OR_NUMBER_PATTERN)}, '"$1$2"')"""


def _fast_path_value(member: str, field: str) -> str:
    return f"get(_quick.items, 0).{identifier(member)}.{identifier(field)}"


def _path(root: str, *names: str) -> str:
    return literal(root + "".join(f'["{name}"]' for name in names))


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"

"""Split CSV lines into fields and cast them with strict format validation.

``from_csv`` needs the number of columns in advance and silently repairs malformed quoting. These
helpers handle cases where the column count varies by file or malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a quoted field (quotes escaped by doubling) or an unquoted field. Possessive quantifiers
# keep matching linear in time and avoid stack growth, regardless of line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted format for each inferable column type, in order of precedence.
TYPE_PATTERNS = {
    "bigint": r"\A-?\d{1,18}\z",
    "double": r"\A-?\d+(?:\.\d+)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}


def split_line(line: Column) -> Column:
    """Split a line into fields, with empty fields as null. Return null for malformed quoting."""
    raw_fields = when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(rf"({_FIELD_PATTERN}),"), 1),
    )
    return transform(raw_fields, _unquote_field)


def parse_typed_value(text: Column, type_name: str) -> Column:
    """Cast text to ``type_name``, returning null unless it strictly matches that type's format."""
    if type_name == "string":
        return text
    return when(text.rlike(TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def _unquote_field(raw: Column) -> Column:
    unquoted = substring(raw, 2, length(raw) - 2)
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(raw)
    )

"""Tests for payload parsing against Python's JSON parser. Corrupted payloads are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from tests.comparing import get_physical_plan, plain_rows
from tests.events import at, make_event, records
from tests.untidy import EDGE_CASE_TIMESTAMP_STRINGS
from tidetable import SourceTable
from tidetable.functions.times import parse_instant
from tidetable.operators.envelope import (
    decode_payload,
    parse_envelope,
    read_changes,
    reject_reason,
)
from tidetable.operators.selection import Selection, TablePattern, select_tables
from tidetable.sources.literal import create_dataframe

ROW_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("name", StringType())
    .add("salary", DoubleType())
    .add("active", BooleanType())
)
VALUES = [
    "1",
    "-0",
    "7.0",
    "1e2",
    "12.50",
    "9223372036854775807",
    "9223372036854775808",
    "true",
    "null",
    '"7"',
    '""',
    '"NaN"',
    '"true"',
    '" a\\n\\"b\\" "',
    '"{\\"id\\":4}"',
    "[]",
    '[1,{"id":2}]',
    '{"id":3}',
]
CORRUPTION_TOKENS = [
    *"{}[],:\"'\\ \t\n\x0b\x000.e-x",
    "NaN",
    "Infinity",
    "/**/",
    "],",
    ",{}",
    '],"token":""}',
]


def generate_payloads(count: int) -> list[bytes]:
    rng = Random(3)
    choice = rng.choice

    def make_object(names: list[str], make_value) -> str:
        keys = rng.choices(names, k=rng.randrange(5))
        return (
            "{"
            + ",".join(f'"{key}"{choice([":", " : "])}{make_value()}' for key in keys)
            + "}"
        )

    def make_section() -> str:
        inner = make_object(
            [*ROW_SCHEMA.names, "ID", "operation"], lambda: choice(VALUES)
        )
        return choice([inner] * 4 + [choice(VALUES)])

    payloads = []
    for _ in range(count):
        text = make_object(["data", "data", "metadata", "other"], make_section)
        if rng.random() < 0.5:
            pos = choice(
                [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            text = (
                text[:pos]
                + choice(["", *CORRUPTION_TOKENS])
                + text[pos + choice([0, 0, 1]) :]
            )
        payloads.append(text.encode())
    return payloads


class JsonFloat(float):
    """A JSON number with a decimal point or exponent that retains its source text."""

    def __init__(self, literal: str) -> None:
        self.written = literal


def parse_in_python(payload: bytes) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    def stringify_scalar(value):
        if isinstance(value, JsonFloat):
            return value.written
        return json.dumps(value) if isinstance(value, int) else value

    try:
        parsed = json.loads(
            payload.decode(), parse_constant=reject_constant, parse_float=JsonFloat
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return True, None, None, None, None, None
    data, metadata = (
        parsed[name] if isinstance(parsed.get(name), dict) else {}
        for name in ("data", "metadata")
    )
    id_, name, salary, active = map(data.get, ROW_SCHEMA.names)
    return (
        False,
        id_ if type(id_) is int and -(2**63) <= id_ < 2**63 else None,
        stringify_scalar(name),
        float(salary) if type(salary) in (int, JsonFloat) else None,
        active if type(active) is bool else None,
        stringify_scalar(metadata.get("operation")),
    )


def test_parse_envelope_matches_strict_json_parser(spark):
    payloads = generate_payloads(20_000)
    parsed_df = parse_envelope(records(spark, payloads), ROW_SCHEMA, ["operation"])
    actual_rows = plain_rows(
        parsed_df.orderBy("seq").select("malformed", "row.*", "operation")
    )
    assert len(actual_rows) == len(payloads)
    for payload, row in zip(payloads, actual_rows):
        for value, expected in zip(row, parse_in_python(payload), strict=True):
            is_nested = isinstance(expected, (dict, list))
            assert (json.loads(value) if is_nested else value) == expected, payload


def test_invalid_bytes_decode_as_replacement_characters(spark):
    rng = Random(4)
    alphabet = b"a\x00\x80\xbf\xc0\xc3\xa9\xe0\xe2\x82\xed\xa0\xf0\x9f\xf4\x90\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    decoded_df = (
        decode_payload(records(spark, payloads)).orderBy("seq").select("record")
    )
    assert plain_rows(decoded_df) == [
        (payload.decode(errors="replace"),) for payload in payloads
    ]


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    records(spark, [make_event(1)]).write.parquet(str(tmp_path / "records"))
    changes_df = read_changes(spark.read.parquet(str(tmp_path / "records")), ROW_SCHEMA)
    plan = get_physical_plan(
        changes_df.filter("row.name = 'a' AND row.salary > 0").select("row.*")
    )
    assert plan.count("from_json(") == 1


def test_parse_instant_accepts_only_valid_timestamps_in_expected_format(spark):
    rows = [(text,) for text in EDGE_CASE_TIMESTAMP_STRINGS]
    df = create_dataframe(spark, rows, "text string")
    valid_df = df.filter(parse_instant(col("text")).isNotNull())
    assert sorted(plain_rows(valid_df)) == [
        ("1969-12-31T23:59:59Z",),
        ("2035-03-01T10:00:00.5Z",),
    ]


def test_source_filter_matches_unicode_escaped_table_name(spark):
    escaped_event = make_event(2, "DELETE", minute=5).replace(
        b'"person"', b'"\\u0070erson"'
    )
    excluded_events = [make_event(3, table="address", note="person"), make_event(None)]
    batch_df = records(spark, [make_event(1), escaped_event, *excluded_events])
    changes_df = read_changes(batch_df, source=SourceTable("public", "person"))
    assert sorted(
        plain_rows(changes_df.select("row.id", "operation", "event_time"))
    ) == [
        (1, "update", at(0)),
        (2, "delete", at(5)),
    ]


def test_row_fields_may_share_names_with_record_columns(spark):
    schema = StructType.fromDDL("id bigint, seq string, data string, `a.b c` string")
    batch_df = records(
        spark,
        [make_event(1, seq="s", data="d", **{"a.b c": "x"}, transaction="mistyped")],
    )
    assert plain_rows(read_changes(batch_df, schema).select("row.*")) == [
        (1, "s", "d", "x")
    ]


def test_reject_reason_reports_first_failed_check(spark):
    control = b'{"metadata": {"record-type": "control"}}'
    df = records(
        spark, [b"{", control, make_event(None), make_event(1), make_event(1, name="")]
    )
    reasons_df = (
        parse_envelope(df, ROW_SCHEMA)
        .orderBy("seq")
        .select(reject_reason(["id", "name"]))
    )
    expected = ["malformed", "control", "missing_id", "missing_name", None]
    assert [reason for (reason,) in plain_rows(reasons_df)] == expected


@pytest.mark.parametrize(
    ("pattern", "selected"),
    [
        ("public.%", {"public.person", "public.tmp_a", "public.tmpXa", "public.a\nb"}),
        ("person", {"public.person", "audit.person"}),
        ("tmp_%", {"public.tmp_a"}),
        ("%.a", set()),
        ("PUBLIC.%", set()),
    ],
)
def test_patterns_select_same_tables_in_python_and_spark(spark, pattern, selected):
    names = [
        "public.person",
        "audit.person",
        "public.tmp_a",
        "public.tmpXa",
        "public.a\nb",
    ]
    tables = [SourceTable.parse(name) for name in names]
    selection = Selection([TablePattern.parse(pattern)])
    schema = "schema_name string, table_name string"
    events_df = create_dataframe(spark, [*tables, ("public", None)], schema)
    assert {str(table) for table in tables if selection.selects(table)} == selected
    assert {
        ".".join(row) for row in plain_rows(select_tables(events_df, selection))
    } == selected

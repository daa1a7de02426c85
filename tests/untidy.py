"""A small dataset of ties, nulls, duplicates, extreme values and boundary cases.

All data is synthetic, including the corrupted payloads and malformed lines.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.events import make_event
from tidetable.functions.times import DAY, HOUR, MINUTE, utc

TICK = timedelta(microseconds=1)
# ASTRAL sorts after NEAR_END by code point, but before it in UTF-16.
ASTRAL = "\N{GRINNING FACE}"
NEAR_END = "\N{HALFWIDTH WHITE CIRCLE}"
TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    "a,b",
    'say "hi"',
    '""',
    "back\\slash",
    "end\\",
    "#hash",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "tab\t",
    "null",
    "NaN",
    "007",
    "?",
    "x" * 3000,
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{LINE SEPARATOR}",
    ASTRAL,
    NEAR_END,
]
TEXT_IDS = [
    None,
    "",
    "0",
    "00",
    " 0",
    "1001",
    "1002",
    "10",
    "9",
    "15",
    "a",
    "A",
    ASTRAL,
    NEAR_END,
]
NUMERIC_IDS = [-(2**63), -1, 0, 1, 2, 3, 4, 5, 7, 2**31, 2**63 - 1]
AGES = [None, -(2**31), -11, -10, -1, 0, 9, 29, 30, 30, 41, 999, 2**31 - 1]
SALARIES = [None, 0.0, 0.1, 1e-7, 1 / 3, -5.5, 58250.5, 90000.0, 123456789.123]
EXTREME_SALARIES = [math.nan, math.inf, -math.inf, 1e300]
SOURCES = [
    ("public", "person"),
    ("public", "person"),
    ("public", "person"),
    ("public", "person"),
    ("public", "employees"),
    ("public", "address"),
    ("audit", "login_log"),
    ("staging", "person"),
    ("public", "tmp_person"),
    ("public", "attachment"),
    ("public", "Person"),
    (None, "person"),
    ("public", None),
    ("", ""),
]
OPERATIONS = [
    "insert",
    *["update"] * 2,
    "UPDATE",
    "delete",
    "Delete",
    "load",
    "update ",
    "",
    None,
]
# Timestamps that queries use as cutoffs.
BOUNDARY_TIMESTAMPS = [
    utc(2025, 3, 1),
    utc(2025, 3, 5, 3, 10),
    utc(2025, 3, 7),
    utc(2025, 3, 8),
    utc(2025, 3, 11, 14),
    utc(2025, 3, 11, 15),
    utc(2025, 3, 13),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T10:00:60Z",
    "2025-03-01 10:00:00Z",
    "2025-03-01T10:00:00",
    "2025-03-01T10:00:00.1234567Z",
    "2025-03-01T10:00:00Z\n",
    "0000-01-01T00:00:00Z",
    "2035-03-01T10:00:00.5Z",
    "1969-12-31T23:59:59Z",
]
CSV_FIELDS = [
    "",
    '""',
    "7",
    "-7",
    "+7",
    " 7",
    "1" * 19,
    "9" * 19,
    "1.50",
    "1.",
    "1e3",
    "TRUE",
    "false",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "2025-03-01",
    "2025-02-30",
    "Ada",
    '"a,b"',
    '"say ""hi"""',
    'in"side',
    "back\\",
    '"open',
    '"shut"x',
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for each table, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice
    persons = [
        (id_, pick(TEXTS), pick(TEXTS[:5]), pick(TEXTS)) for id_ in NUMERIC_IDS[::2]
    ]
    log, commits = _random_member_history(rng)
    return {
        "stream_records": _stream(rng),
        "person_source": persons + [(id_, "Ada", "F", None) for id_ in range(100, 220)],
        "survey_forms": [_random_form(rng, index) for index in range(150)],
        "staff_load": [row[:4] for row in _random_staff_rows(rng)],
        "staff_upserts": [row[:5] for row in _random_staff_rows(rng)],
        "staff_deletes": [(pick(TEXT_IDS),) for _ in range(8)]
        + [(None,), ("k3",), ("k3",)],
        "staff_widened": _random_staff_rows(rng)[:25],
        "member_log": log,
        "member_commits": commits,
        "csv_lines": _random_csv_lines(rng),
        "contact_cards": [_random_contact(rng, id_) for id_ in range(40)],
        "contact_updates": [
            (seq, *_random_contact(rng, pick([None, *range(25, 55)])))
            for seq in range(40)
        ],
        "region": [(1, "a"), (1, "a"), (None, None)],
        "nation": [],
        "customer": [(1,), (2, "b")],
        "supplier": [(1,)],
        "part": [(1,)],
        "orders": [(1, 1)],
        "lineitem": [
            (
                pick([1, 2, 3]),
                index,
                1,
                pick([None, 1, 2]),
                1.0 * index,
                None,
                0.0,
                0.0,
                "N",
                "O",
            )
            + (pick([None, datetime(1999, 1, 1), datetime(1999, 1, 2)]),)
            for index in range(40)
        ],
    }


def write_dataset(
    output_dir: Path, reference_dir: str, rows: dict[str, list[tuple]]
) -> str:
    """Write rows using the table schemas in ``reference_dir``; missing columns are null."""
    for name, table_rows in rows.items():
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng: Random) -> datetime:
    offsets = [
        -10 * MINUTE,
        -TICK,
        0 * TICK,
        0 * TICK,
        TICK,
        10 * MINUTE,
        20 * MINUTE + TICK,
        HOUR,
    ]
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(offsets)


def _stream(rng: Random) -> list[tuple]:
    pick = rng.choice
    lags = [-TICK, 0 * TICK, TICK, MINUTE, MINUTE + TICK, 10 * MINUTE, DAY, DAY + TICK]
    records = []
    for seq in rng.sample(range(-500, 5000), 900):
        event_time = _random_timestamp(rng)
        key = pick(["hot", "hot", "a", "A", ASTRAL, NEAR_END])
        payload = _random_envelope(rng, event_time)
        anomaly_draw = rng.random()
        if anomaly_draw < 0.05:
            payload = pick(
                [b"", b" ", b"null", b"{}", b"\xff\xfe", b"[" + payload + b"]"]
            )
        elif anomaly_draw < 0.10:
            payload = pick(
                [payload[:-1], payload + b"}", payload + payload, payload + b" x"]
            )
        elif anomaly_draw < 0.18:
            fields = [pick(CSV_FIELDS) for _ in range(pick([4, 5, 5, 5, 5, 6]))]
            fields[1] = pick(CSV_FIELDS[:9])
            key = "csv:person"
            payload = ",".join(fields).encode()
        elif anomaly_draw < 0.26 and records:
            _, _, key, event_time, payload = pick(records[:40])
        shard = pick(["s0", "s0", "s1", "S1", ""])
        records.append((seq, shard, key, event_time + pick(lags), payload))
    duplicates = rng.choices(records, k=60) + [records[0]] * 200
    future_event = make_event(1).replace(
        b"2025-03-01T00:00:00.000000", b"9999-12-31T12:59:59.999999"
    )
    oversized = b" " * 1_000_001
    outliers = [
        (9000, "s0", "large", BOUNDARY_TIMESTAMPS[2], oversized),
        (9001, "s9", "a", BOUNDARY_TIMESTAMPS[2], future_event),
    ]
    return records + duplicates + outliers


def _random_envelope(rng: Random, event_time: datetime) -> bytes:
    pick = rng.choice
    row = {
        "id": pick([*NUMERIC_IDS, *range(100, 130), *[7] * 20, None, "7", 7.0, 2**63]),
        "name": pick([*TEXTS, 12, True]),
        "gender": pick(["F", "F", "F", "f", "", None]),
        "time_stamp": pick(
            ["2025-03-01 10:00", "2025-03-02 10:00", "", ASTRAL, NEAR_END, None]
        ),
        "salary": pick([89999.99, 90000, 1e5, "95000", None, True]),
        "person_id": pick([*NUMERIC_IDS, None, "7"]),
        "succeeded": pick([True, False, "true", 1, None]),
        pick(
            ["city", "City", "seq", "operation", "changed_at", "row", "_op", "a b", ""]
        ): pick(["x", 5, 1.5, False, None, [1], {"id": 1}]),
    }
    schema_name, table_name = pick(SOURCES)
    metadata = {
        "timestamp": pick(
            [f"{event_time:%Y-%m-%dT%H:%M:%S.%f}Z"] * 100 + EDGE_CASE_TIMESTAMP_STRINGS
        ),
        "record-type": pick(["data"] * 9 + ["control", "Control", None]),
        "operation": pick(OPERATIONS),
        "schema-name": schema_name,
        "table-name": table_name,
        "transaction-id": pick(
            [*range(-20, 300), *[2**40] * 10, *[None] * 30, "5", 5.5]
        ),
    }
    data = pick([row] * 20 + [{"id": row["id"]}] * 3 + [None, 5, [row], {}])
    envelope = {"data": data, "metadata": pick([metadata] * 40 + ["text"])}
    text = json.dumps(
        envelope, indent=pick([None, None, 1]), ensure_ascii=pick([True, False])
    )
    if rng.random() < 0.05:
        text = text.replace('"person"', '"\\u0070erson"')
    return pick([b"", b"", b"\n "]) + text.encode().replace(b'"ada"', b'"a\xffa"')


def _random_form(rng: Random, index: int) -> tuple:
    pick = rng.choice
    questions = pick([None, [], [None], [""], ["", ""], rng.choices(TEXTS, k=4)])
    fee = pick([None, Decimal("0.00"), Decimal("-9999999.99")])
    submitted_at = pick(
        [None, utc(1969, 12, 31, 23, 59, 59, 1), *[_random_timestamp(rng)] * 10]
    )
    return (
        index * 3,
        pick([None, *NUMERIC_IDS, 7, 7, 101]),
        pick(TEXTS),
        questions,
        fee,
        submitted_at,
    )


def _random_values(rng: Random, salaries: list) -> tuple:
    pick = rng.choice
    return pick(TEXTS), pick(AGES), pick(salaries), pick([None, 0, 1, 20411])


def _random_staff_rows(rng: Random) -> list[tuple]:
    ids = [*TEXT_IDS, *["0"] * 10, *(f"k{index}" for index in range(25))]
    salaries = SALARIES + EXTREME_SALARIES
    return [
        (seq, rng.choice(ids), *_random_values(rng, salaries))
        for seq in rng.sample(range(-50, 500), 70)
    ]


def _random_member_history(rng: Random) -> tuple[list[tuple], list[tuple]]:
    pick = rng.choice
    versions = range(-3, 45)
    uncommitted_versions = {-3, 11, 21, 43, 44}
    columns = [
        ("id", "string"),
        ("age", "int"),
        ("age", "bigint"),
        ("Age", None),
        (None, "int"),
    ]
    columns.append(None)
    commits = [
        (
            version,
            f"202503{1 + (version + 3) * 14 // 48:02d}{pick(['000000000', '235959999'])}",
            pick(["upsert", "delete", ""]),
            pick([None, [], *[rng.choices(columns, k=4)] * 5]),
        )
        for version in versions
        if version not in uncommitted_versions
    ]
    log = []
    for id_ in [*TEXT_IDS[1:], *(f"k{index}" for index in range(150))]:
        values = _random_values(rng, SALARIES)
        for version in sorted(
            rng.sample([*set(versions) - {17}], pick([1, 2, 3, 6, 30]))
        ):
            if rng.random() < 0.7:
                values = _random_values(
                    rng, SALARIES + EXTREME_SALARIES * (id_ in ("k1", "k2", "a"))
                )
            log.append(
                (id_, version, pick(["insert", "update", "DELETE", "delete"]), *values)
            )
    return rng.sample(log, len(log)), rng.sample(commits, len(commits))


def _random_csv_lines(rng: Random) -> list[tuple]:
    headers = [
        "name,age,city",
        "city,name,age,pincode",
        'salary,"age",,age',
        "name,Name,a b,x.y",
        '"broken',
        "",
        ",",
        "name",
    ]
    folders = [
        "profile/",
        "profile/2025/",
        "profile/",
        "Profile/",
        "profile2/",
        "/",
        "a b../",
    ]
    lines = [
        ("profile", 1, "age"),
        ("profile", 2, "7"),
        ("profile", 3, ""),
        ("bare/only.csv", 5, "a,b"),
        ("typed/a.csv", 1, "whole,real,flag,day,none"),
        ("typed/a.csv", 2, "-7,1,TRUE,2024-02-29,"),
        ("typed/a.csv", 3, ',1.50,false,"2025-03-01",""'),
        ("nameless/a.csv", 1, ","),
        ("nameless/a.csv", 2, "1,2"),
    ]
    for index in range(30):
        path = f"{rng.choice(folders)}{index}.csv"
        header = rng.choice(headers)
        header_line_no, *data_line_nos = sorted(
            rng.sample(range(-5, 400), rng.choice([1, 8, 8, 90]))
        )
        lines.append((path, header_line_no, header))
        for line_no in data_line_nos:
            num_fields = header.count(",") + rng.choice([0, 1, 1, 1, 1, 2])
            lines.append(
                (path, line_no, ",".join(rng.choices(CSV_FIELDS, k=num_fields)))
            )
    return rng.sample(lines, len(lines))


def _random_contact(rng: Random, id_: int | None) -> tuple:
    """Generate a contact in the new schema; writing with the old schema drops the added fields."""
    pick = rng.choice
    flags = [None, True, False]
    address = {
        "street": pick(TEXTS),
        "pincode": pick([None, -1, 20411]),
        "city": pick(TEXTS),
    }
    phone = {"kind": pick(TEXTS), "digits": pick(TEXTS), "verified": pick(flags)}
    channel = {"enabled": pick(flags), "priority": pick([None, 0, 3])}
    return (
        id_,
        pick([None, address, address]),
        pick([None, [], [None, phone], [phone, {}, phone]]),
        pick([None, [], [("sms", channel), ("SMS", None), ("", channel)]]),
    )

"""Tests for CSV parsing, export, crawling and ingestion. Malformed lines are synthetic."""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, plain_rows
from tests.untidy import TEXTS
from tidetable.functions.csv_text import split_line
from tidetable.functions.times import utc
from tidetable.jobs.crawl import crawl
from tidetable.jobs.csv_ingest import CsvIngest
from tidetable.jobs.extract import extract_to_csv
from tidetable.session import scoped_settings
from tidetable.sources.csv_files import read_lines
from tidetable.sources.literal import create_dataframe


def reference_split_line(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else [field or None for field in fields]


def generate_all_strings(alphabet: str, max_len: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_len + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_split_line_matches_reference_implementation(spark):
    lines = [
        *generate_all_strings('a,"\n', 7),
        '"' + 'long ""text"" ' * 50_000 + '",' + "x," * 50_000,
    ]
    df = create_dataframe(spark, zip(lines), "line string")
    actual = dict(plain_rows(df.select("line", split_line(col("line")))))
    assert actual == {line: reference_split_line(line) for line in lines}


def test_export_round_trips_strings(spark, tmp_path):
    texts = [
        *TEXTS,
        *generate_all_strings('a,"\\\n\r \0#\N{BYTE ORDER MARK}', 3),
        "first",
    ]
    rows = [(text, text, text) for text in texts] + [("first", "middle", "last")]
    df = create_dataframe(spark, rows, "first string, middle string, last string")
    assert_same_rows(plain_rows(extract_to_csv(df, str(tmp_path / "out"))), rows)


def test_export_round_trips_numbers_and_timestamps(spark, tmp_path):
    doubles = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    timestamps = [
        utc(1, 1, 1),
        utc(1582, 10, 10),
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    rows = [
        (number, ts, Decimal("-0.01")) for number, ts in product(doubles, timestamps)
    ]
    df = create_dataframe(
        spark, rows, "number double, instant timestamp, fee decimal(9,2)"
    )
    assert_same_rows(
        plain_rows(extract_to_csv(df, str(tmp_path / "out"))), plain_rows(df)
    )


def test_export_serializes_arrays_and_overwrites_only_with_replace(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = enumerate([None, [], [None], ["a", None, "", "a"]])
    df = create_dataframe(spark, rows, "id int, items array<string>")
    extract_to_csv(df.limit(1), path)
    with pytest.raises(AnalysisException):
        extract_to_csv(df, path)
    exported_df = extract_to_csv(df, path, replace=True)
    assert sorted(plain_rows(exported_df)) == [(0, None), (1, ""), (2, ""), (3, "a,,a")]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError):
            extract_to_csv(spark.range(1), str(path), replace=True)
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    input_dir = tmp_path / "a root%" / "a+b %20"
    input_dir.mkdir(parents=True)
    (input_dir / "drop.csv").write_text("\r\n".join(lines))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = sorted(plain_rows(read_lines(spark, str(input_dir.parent))))
    assert actual[0] == ("a+b %20/drop.csv", 1, "line 0")
    assert [text for _, _, text in actual] == lines


def test_crawl_registers_table_per_directory_and_updates_on_rerun(spark, tmp_path):
    input_dir = tmp_path / "drops" / "branch"
    input_dir.mkdir(parents=True)

    def crawl_and_read():
        crawl(
            read_lines(spark, str(input_dir.parent)), "crawled", str(tmp_path / "lake")
        )
        return spark.table("crawled.branch").drop("_op", "_version_no", "_commit_time")

    (input_dir / "1.csv").write_text("code,city\n1,Ely\n")
    assert crawl_and_read().dtypes == [("code", "bigint"), ("city", "string")]
    (input_dir / "2.csv").write_text('City,code\n"Rye, East",B2\nshort\n')
    crawled_df = crawl_and_read()
    assert dict(crawled_df.dtypes) == dict.fromkeys(
        ["code", "city", "City_fc33f7"], "string"
    )
    assert sorted(plain_rows(crawled_df.select("code", "city", "City_fc33f7"))) == [
        ("1", "Ely", None),
        ("B2", None, "Rye, East"),
    ]


def test_crawl_renames_tables_and_columns_only_on_collision(spark, tmp_path):
    files = {
        "People": "Name,Age,zip.code (new),_op\nAda,36,7,x",
        "a-b": "x\n1",
        "a_b": "x\n2",
    }
    for dir_name, text in files.items():
        (tmp_path / "drops" / dir_name).mkdir(parents=True)
        (tmp_path / "drops" / dir_name / "1.csv").write_text(text)
    report_df = crawl(
        read_lines(spark, str(tmp_path / "drops")), "named", str(tmp_path / "lake")
    )
    people_df = spark.sql("SELECT Name, Age, `zip.code (new)` FROM named.People")
    assert plain_rows(people_df) == [("Ada", 36, 7)]
    assert plain_rows(spark.table("named.a_b").select("x")) == [(2,)]
    for row in report_df.filter("folder = 'a-b' OR col_name = '_op'").collect():
        (value,) = (
            spark.table(f"named.{row.table_name}").select(row.table_column).first()
        )
        assert value == {"x": 1, "_op": "x"}[row.col_name]


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    def make_job() -> CsvIngest:
        paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
        return CsvIngest(
            spark, {"id": "bigint", "day": "bigint"}, ["id"], ["day"], *paths, "paid"
        )

    (landing_dir := tmp_path / "drops").mkdir()
    (landing_dir / "b.csv").write_text("id,day\n1,5\nx,5\n2,1\n")
    failing_job = make_job()
    failing_job.quarantine.audit = lambda _: 1 / 0
    with pytest.raises(ZeroDivisionError):
        failing_job.run_on_folder(str(landing_dir))
    (landing_dir / "a.csv").write_text('day,id\n4,1\n2,2\n"broken\n')
    make_job().run_on_folder(str(landing_dir))
    (landing_dir / "b.csv").write_text("id,day\n1,9\n")
    make_job().run_on_folder(str(landing_dir))
    assert sorted(plain_rows(spark.table("paid").select("id", "day"))) == [
        (1, 5),
        (2, 2),
    ]
    rejected_df = (
        make_job().quarantine.read().select("file_path", "reason", "line_text")
    )
    assert sorted(plain_rows(rejected_df)) == [
        ("a.csv", "bad_line", '"broken'),
        ("b.csv", "missing_id", "x,5"),
    ]

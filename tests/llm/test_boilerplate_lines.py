"""Tests for per-site boilerplate line removal."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    plain_rows,
)
from tests.llm.samples import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tidetable.llm.boilerplate_lines import (
    find_boilerplate_lines,
    drop_boilerplate_lines,
    extract_host,
)
from tidetable.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)


def test_boilerplate_removal_matches_reference_sql(spark, corpus_dir):
    result = texts_without_boilerplate(spark, corpus_dir)
    expected = connect_duckdb(corpus_dir).sql(TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(plain_rows(result), expected)
    assert "Python" not in get_physical_plan(result)


def test_drops_lines_only_above_per_site_max_share(spark, either_join):
    cases = [
        # "Menu" is on three of four pages, ignoring padding and repeats within a page.
        ("small", "Menu\nfirst\n\n  Menu\r\nlast\n", "first\n\nlast\n", 6, 2),
        ("small", "\tMenu", "", 1, 1),
        ("small", "Menu\n\nmenu", "\nmenu", 3, 1),
        ("small", "\nOften\nOften\nOften", "\nOften\nOften\nOften", 4, 0),
        # Three of six pages does not exceed max_share.
        *[("large", "Menu", "Menu", 1, 0)] * 3,
        ("large", None, None, 0, 0),
        *[("large", "", "", 1, 0)] * 2,
        *[("tiny", "Menu", "Menu", 1, 0)] * 2,
        *[(None, "Footer", "", 1, 1)] * 3,
    ]
    pages = documents(spark, [(None, text, None, site) for site, text, *_ in cases])
    pages = with_conflicting_columns(pages).withColumn("N_LINES", lit("stale"))
    cleaned = drop_boilerplate_lines(pages, col("source"), max_share=0.5)
    actual = plain_rows(cleaned.select("source", "text", "n_lines", "n_dropped"))
    assert_same_rows(actual, [(site, *expected) for site, _, *expected in cases])
    assert all(
        row[name] == name for row in cleaned.collect() for name in CONFLICTING_COLUMNS
    )


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/?q",
        "//a.example",
        "https://b.example",
        "::",
    ]
    pages = spark.createDataFrame(
        [(url, "Menu") for url in urls], "url string, text string"
    )
    result = find_boilerplate_lines(pages, extract_host("url")).select(
        "site.name", "n_pages", "site_pages"
    )
    assert plain_rows(result) == [("a.example", 3, 3)]


def test_handles_very_long_pages_and_empty_input(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(30_000))
    pages = documents(
        spark, [(doc_id, f"{boilerplate}\nown {doc_id}") for doc_id in range(3)]
    )
    cleaned = drop_boilerplate_lines(pages, col("source"))
    assert sorted(row.text for row in cleaned.collect()) == ["own 0", "own 1", "own 2"]
    assert drop_boilerplate_lines(documents(spark, []), col("source")).collect() == []

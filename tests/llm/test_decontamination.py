"""Tests for suffix-array decontamination against a brute-force reference."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, get_physical_plan, plain_rows
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidetable.llm import decontamination, suffix_array
from tidetable.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    find_longest_matches,
    count_matched_words,
)
from tidetable.llm.queries import benchmark_contamination, read_table
from tidetable.llm.suffix_array import SuffixArray, sort_suffixes
from tidetable.llm.words import Words

ITEMS_SCHEMA = "item_id long, text string"


def texts_strategy(alphabet: str):
    return st.lists(
        st.none() | st.lists(st.sampled_from(alphabet), max_size=25).map(" ".join),
        max_size=5,
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=30), st.integers(1, 6))
def test_sorts_suffixes_lexicographically(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(sort_suffixes(np.array(symbols, np.int64))) == expected


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts_strategy("aab"), texts_strategy("aaabbc"), st.integers(1, 5))
def test_finds_all_maximal_matches(texts, items, min_length):
    texts = [*texts, None]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_OCCURRENCES_AT_ONCE", 16)
        index = SuffixArray(Words.of(pa.array(texts, pa.string())))
        matches = index.matches(Words.of(pa.array(items, pa.string())), min_length)
    rows = zip(
        matches.text,
        matches.start,
        matches.length,
        map(str, matches.item),
        matches.item_start,
    )
    assert sorted(rows) == [
        (text_index, *match)
        for text_index, text in enumerate(texts)
        for match in brute_force.maximal_matches(
            text, list(enumerate(items)), min_length
        )
    ]


def test_contamination_matches_brute_force_ngram_search(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(corpus_dir, "benchmark")
    ]
    hits = brute_force.benchmark_hits([row["text"] for row in rows], items, 10)
    expected = [
        (
            row["doc_id"],
            len(brute_force.plain_words(row["text"])),
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
            bool(positions),
        )
        for row, (positions, item_ids) in zip(rows, hits)
    ]
    assert any(row[-1] for row in expected)
    result = benchmark_contamination(spark, corpus_dir).drop("longest_match")
    assert_same_rows(plain_rows(result), expected)


def test_drops_contaminated_documents_in_one_scan(
    spark, corpus_dir, without_broadcasts
):
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    result = drop_contaminated(*tables)
    expected = benchmark_contamination(spark, corpus_dir).filter("NOT contaminated")
    assert_same_rows(
        plain_rows(result.select("doc_id")), plain_rows(expected.select("doc_id"))
    )
    plan = get_physical_plan(result, "simple")
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == plan.count("EvalPython") == 1
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_edge_case_matches_are_independent_of_block_size(spark, block_bytes):
    question = generate_text(1, 30).split()
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[15:])),
        (3, "Qué_tal?"),
        (4, "!"),
        (5, None),
    ]
    rows = [
        (1, f"{generate_text(2, 5)} {', '.join(question[3:28]).upper()}"),
        (2, " ".join(question[:9])),
        (3, " ".join(question[9:18])),
        *[(None, "qué tal; QUÉ tal")] * 2,
        (4, None),
        (4, ""),
        (5, f"{generate_text(3, 3_000)} {' '.join(question[:10])}"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    overlaps = find_overlaps(input_df, benchmark, block_bytes=block_bytes)
    actual = overlaps.withColumn("n_hit", count_matched_words("matches")).collect()
    hits = brute_force.benchmark_hits([text for _, text in rows], items, 10)
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.matches)), row.n_hit) for row in actual],
        [
            (doc_id, brute_force.maximal_matches(text, items, 10), len(positions))
            for (doc_id, text), (positions, _) in zip(rows, hits)
        ],
    )
    assert sorted(plain_rows(find_longest_matches(overlaps))) == [
        ("10", 1, 1, 17, 0, 13),
        ("2", 2, 1, 5, 3, 25),
        ("3", 2, None, 0, 0, 2),
    ]
    result = drop_contaminated(input_df, benchmark, block_bytes=block_bytes)
    assert result.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in result.collect()) == [2, 3, 4, 4]


@pytest.mark.parametrize("store", ["file", "viewfs"])
def test_builds_blocks_on_executors_and_searches_in_one_scan(
    spark, monkeypatch, tmp_path, store
):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    texts = [*items, (6, generate_text(6, 20)), (7, f"{items[5][1]} {items[0][1]}")]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(2)
    if store == "viewfs":
        mount_key = "fs.viewfs.mounttable.blocks.link./shared"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        monkeypatch.setattr(
            decontamination, "scratch_path", lambda *_: "viewfs://blocks/shared/b"
        )
    # This patch only affects the driver, since tasks run in separate worker processes.
    monkeypatch.setattr(
        Words, "of", lambda *_: pytest.fail("items were split outside a task")
    )
    result = drop_contaminated(documents(spark, texts), benchmark, block_bytes=300)
    assert [row.doc_id for row in result.collect()] == [6]
    plan = get_physical_plan(result, "simple")
    assert "Join" not in plan and plan.count("EvalPython") == 1


def test_finds_overlap_at_end_of_long_repetitive_text(spark):
    docs = documents(
        spark, [(1, f"{'la ' * 1_500_000}{generate_text(1, 12)}"), (2, "la la")]
    )
    actual = find_overlaps(
        docs, spark.createDataFrame([(None, generate_text(1, 12))], ITEMS_SCHEMA)
    ).collect()
    assert [list(map(tuple, row.matches)) for row in sorted(actual)] == [
        [(1_500_000, 12, None, 0)],
        [],
    ]


def test_handles_empty_documents_or_benchmark(spark):
    benchmark = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert (
        drop_contaminated(documents(spark, [(1, "a b")]), empty_benchmark).count() == 1
    )
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0

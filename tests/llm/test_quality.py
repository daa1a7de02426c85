"""Test quality counts against brute force, and quality thresholds per peer group."""

from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows, get_physical_plan, plain_rows
from tests.llm.brute_force import quality_counts
from tests.llm.samples import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidetable.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    keep_good_documents,
    compute_quality_thresholds,
)
from tidetable.llm.queries import quality_verdicts


def generate_text_with_symbols(seed: int, num_symbols: int) -> str:
    return generate_text(seed, 100).replace(" ", "* ", num_symbols)


def test_counts_match_brute_force_and_verdicts_match_labels(spark, corpus_dir):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    document_rows = read_table_rows(corpus_dir, "documents")
    expected = [(row["doc_id"], *quality_counts(row["text"])) for row in document_rows]
    assert_same_rows(
        plain_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")),
        expected,
    )
    assert "Python" not in get_physical_plan(verdicts_df)

    # The labels are not an input to the quality rules.
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    labelled_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    for label in (0, 1):
        matches = [
            row.kept == label for row in labelled_rows if labels[row.doc_id] == label
        ]
        assert sum(matches) >= 0.99 * len(matches) > 0


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x\nx\nx \n\n\nX",
        "😀 é <|> a b",
    ]
    texts += [
        "".join(rng.choices("ab  \n\t\r#", k=rng.randint(0, 300))) for _ in range(100)
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        "spam " * 100_000,
        generate_text(2, 100_000),
    ]
    texts += [
        f"{generate_text(3, 25)} {generate_text(4, num_filler_words)} {generate_text(3, 25)}"
        for num_filler_words in (49, 50)
    ]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    expected = [(doc_id, *quality_counts(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        plain_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")),
        expected,
    )
    assert verdicts_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    hashes_df = spark.range(400_000).selectExpr(
        "hash(string(id), string(id + 1), string(id + 2))"
    )
    assert hashes_df.distinct().count() < 400_000
    verdict = evaluate_quality(
        documents(spark, [(1, " ".join(map(str, range(400_002))))])
    ).first()
    assert (verdict.n_words, verdict.n_repeat_words) == (400_002, 0)


def test_documents_are_filtered_by_peer_group_thresholds(spark, either_join):
    peer_rows = [(n, generate_text(n, 100), "en", "news") for n in range(200)]
    peer_rows += [
        (n, generate_text_with_symbols(n, 30 + n % 20), "en", "code")
        for n in range(200, 240)
    ]
    peer_rows += [(n, generate_text(n, 100), None, None) for n in range(240, 280)]
    peer_rows += [
        (n, generate_text(n, 200).replace(" ", "", 140), "de", "news")
        for n in range(280, 320)
    ]
    symbol_text = generate_text_with_symbols(1000, 40)
    long_word_text = generate_text(1001, 200).replace(" ", "", 140)
    accepted_rows = [
        (None, symbol_text, "en", "code"),
        (7, long_word_text, "de", "news"),
    ]
    accepted_rows += [
        (8, generate_text_with_symbols(8, 9), "en", "news"),
        (9, generate_text(9, 100), "en", "blog"),
    ] * 2
    rejected_rows = [
        (None, symbol_text, *peer_group)
        for peer_group in (("en", "news"), ("en", "blog"), (None, None))
    ]
    rejected_rows += [
        (7, long_word_text, "en", "news"),
        (8, generate_text_with_symbols(8, 10), "en", "news"),
    ]
    rejected_rows += [
        (9, generate_text(9, 100), "de", "news"),
        (10, None, "xx", "news"),
        (10, "", "en", None),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*peer_rows, *accepted_rows, *rejected_rows])
    )
    filtered_df = keep_good_documents(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert_same_rows(
        plain_rows(filtered_df.select("doc_id", "text", "lang", "source")),
        [*peer_rows, *accepted_rows],
    )


def test_small_source_falls_back_to_merged_language_sketches(spark):
    rows = [
        (n, generate_text_with_symbols(n, n + 1), "en", "large" if n < 36 else "small")
        for n in range(40)
    ]
    thresholds = {
        row.source: row
        for row in compute_quality_thresholds(documents(spark, rows)).collect()
    }
    assert (thresholds["large"].n_peers, thresholds["small"].n_peers) == (36, 40)
    assert thresholds["large"].symbols.high == pytest.approx(0.27 + 3 * (0.27 - 0.09))
    assert thresholds["small"].symbols.high == pytest.approx(0.30 + 3 * (0.30 - 0.10))


def test_large_source_thresholds_are_independent_of_partitioning(spark):
    input_df = documents(
        spark, [(n, generate_text(n, 50 + n % 97)) for n in range(9_000)]
    )
    two_partition_result, seven_partition_result = (
        compute_quality_thresholds(input_df.repartition(n)).collect() for n in (2, 7)
    )
    assert (
        two_partition_result == seven_partition_result
        and two_partition_result[0].n_peers == 9_000
    )


def test_empty_input_returns_no_rows(spark):
    assert keep_good_documents(documents(spark, [])).collect() == []

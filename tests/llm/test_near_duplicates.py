"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, plain_rows
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidetable.llm import near_duplicates
from tidetable.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tidetable.llm.queries import near_duplicate_components
from tidetable.llm.shingles import (
    PackedSets,
    SimilarityConfig,
    compute_lsh_buckets,
    compute_similarity_sketches,
    hashed_shingles,
    numbered_shingles,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def random_pairs(num_pairs: int, num_shared: int, num_extra: int) -> PackedSets:
    """Generate pairs of sets where the second omits ``num_extra`` elements of the first."""
    supersets = np.random.default_rng(0).integers(
        0, 2**63, (num_pairs, num_shared + num_extra), np.uint64
    )
    values = np.hstack((supersets, supersets[:, :num_shared])).reshape(-1)
    return PackedSets(values, np.tile([num_shared + num_extra, num_shared], num_pairs))


@pytest.mark.parametrize(("common", "own"), [(1, 0), (1, 1), (17, 3), (300, 700)])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(common, own):
    sketches = compute_similarity_sketches(random_pairs(300, common, own), 128)
    assert (sketches != np.iinfo(np.uint64).max).all()
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    similarity = common / (common + own)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() <= 1.15 * similarity * (1 - similarity) / 128


@pytest.mark.parametrize(("common", "own"), [(6, 1), (17, 3), (170, 30)])
def test_pairs_at_threshold_share_an_lsh_bucket(common, own):
    buckets = compute_lsh_buckets(random_pairs(3000, common, own), STRICT_SIMILARITY)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


@pytest.mark.parametrize("shingler", [hashed_shingles, numbered_shingles])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_match_brute_force(shingler, width):
    texts = [
        "cut",
        None,
        "",
        " \n",
        "a",
        "A b",
        "a b a B a b",
        "É é\x0bé é\x1c",
        generate_text(1, 40),
    ]
    sizes = shingler(pa.array(texts)[1:], width).sizes
    assert list(sizes) == [len(brute_force.shingles(text, width)) for text in texts[1:]]
    assert list(shingler(pa.array([None], pa.string()), width).sizes) == [0]


def test_document_groups_match_brute_force(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    expected = brute_force.near_duplicate_rows(texts, 3, 85)
    assert not all(kept for *_, kept in expected)
    assert_same_rows(plain_rows(near_duplicate_components(spark, corpus_dir)), expected)


def test_groups_spanning_blocks_stay_connected(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 4_000)
    base_text = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    boundary_words = generate_text(3, 22).split()
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 2))
    outliers = [replace_random_words(base_text, 500 + i, 5) for i in range(20)]
    texts = [
        *outliers,
        *(replace_random_words(base_text, i, 1 + i % 4) for i in range(120)),
        *(
            replace_random_words(outlier, 900 + i, 3)
            for i, outlier in enumerate(outliers)
        ),
        *chain[::2],
        *chain[1::2],
        *[base_text] * 30,
        # Sharing 17 of 20 shingles meets the threshold exactly; sharing 16 falls below it.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:19], boundary_words[4:])
        ),
        *(
            None,
            "",
            " \n",
            "",
            "One",
            "one",
            "one two",
            "one\ttwo\n",
            "two one",
            "É",
            "é",
        ),
        *(
            generate_text(4, 50_000),
            replace_random_words(generate_text(4, 50_000), 1, 500),
        ),
    ]
    texts_by_id = dict(enumerate(texts, -5))
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts_by_id.items())),
        STRICT_SIMILARITY,
    )
    assert_same_rows(
        plain_rows(groups_df), brute_force.near_duplicate_rows(texts_by_id, 3, 85)
    )


@pytest.fixture
def in_linear_work(monkeypatch):
    """Use small blocks and fail the test if it falls back to pairwise block comparison."""
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 4_000)
    monkeypatch.delattr(near_duplicates._ComponentBuilder, "_stray_seats")


def test_texts_sharing_only_a_long_passage_are_not_grouped(spark, in_linear_work):
    rows = [
        (doc_id, f"{generate_text(-1, 200)} {generate_text(doc_id + 2, 19)}")
        for doc_id in range(300)
    ]
    assert (
        near_duplicate_groups(documents(spark, rows), STRICT_SIMILARITY)
        .filter("kept")
        .count()
        == 300
    )


def test_large_group_is_connected_when_bucket_representative_is_not_a_member(
    spark, in_linear_work
):
    rows = [
        (
            doc_id,
            replace_random_words(generate_text(1, 150), doc_id, 1 if doc_id else 6),
        )
        for doc_id in range(300)
    ]
    group_sizes_df = (
        near_duplicate_groups(documents(spark, rows), STRICT_SIMILARITY)
        .groupBy("component_id")
        .count()
    )
    assert sorted(plain_rows(group_sizes_df)) == [(0, 1), (1, 299)]


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 1, 1)),
        (2, text_b),
        (3, text_b),
    ]
    rows += [(None, text_a), (4, text_c), (5, None), (6, None), (7, "")]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(
        plain_rows(deduplicated_df.select("doc_id", "text")), [rows[0], *rows[5:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

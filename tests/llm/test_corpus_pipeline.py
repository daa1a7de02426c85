"""End-to-end tests for the corpus pipeline, using documents with injected defects."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tidetable.llm.tokenization import DEFAULT_MODEL
from tidetable.scratch import materialize

QUESTION = generate_text(-1_000, 30)


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(200)}
    with_footer = {
        doc_id: f"{clean[doc_id]}\nVisit our shop today" for doc_id in range(20)
    }
    low_quality = {
        200: None,
        201: "",
        202: "too short",
        203: generate_text(203, 100).replace(" ", "$$$ "),
    }
    duplicates = {204: clean[0], 205: replace_random_words(clean[50], 1, 2)}
    contaminated = {206: f"{generate_text(206, 20_000)} {QUESTION}"}
    rows = [
        *(clean | with_footer | low_quality | duplicates | contaminated).items(),
        (60, clean[60]),
    ]
    rows.append((207, generate_text(207, 80), None, None))
    input_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'mine' AS n_lines"
    )
    sf_dir = write_tables(spark, tmp_path, input_df)

    docs, expected_ids = spark.read.parquet(f"{sf_dir}/documents.parquet"), {
        row[0] for row in rows
    }
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES,
        [low_quality, {}, duplicates, contaminated, {}],
        strict=True,
    ):
        assert docs.dtypes == input_df.dtypes
        docs, expected_ids = (
            materialize(stage(spark, docs, sf_dir)),
            expected_ids - dropped.keys(),
        )
        assert {row.doc_id for row in docs.select("doc_id").collect()} == expected_ids

    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    result = docs.collect()
    assert sorted((row.doc_id, row.n_chars, row.token_ids) for row in result) == [
        (doc_id, len(text), tokenizer.encode(text))
        for doc_id, text in (clean | {207: generate_text(207, 80)}).items()
    ]
    assert all(row.lossless and row.n_lines == "mine" for row in result)
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    )
    assert result.collect() == [] and "token_ids" in result.columns

"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables,
and processes the previous stage's full output. All but the last preserve the schema of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tidetable.llm.boilerplate_lines import drop_boilerplate_lines
from tidetable.llm.decontamination import drop_contaminated
from tidetable.llm.lookups import unpack_struct
from tidetable.llm.near_duplicates import drop_near_duplicates
from tidetable.llm.quality import keep_good_documents
from tidetable.llm.queries import read_table
from tidetable.llm.shingles import SimilarityConfig
from tidetable.llm.tokenization import encode
from tidetable.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, null and empty texts, and outliers for their language and source."""
    return keep_good_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a source's documents and recompute ``n_chars``.

    Rows are kept even if all their lines are removed, and all other columns are unchanged.
    """
    pages = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    cleaned = drop_boilerplate_lines(pages, col("source"))
    return unpack_struct(
        cleaned, "document", text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words aren't clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, with a round-trip check. Nulls stay null."""
    return encode(docs).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

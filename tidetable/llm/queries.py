"""Queries that run the corpus operators on Parquet tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). Constants ending
in ``_SQL`` hold equivalent DuckDB queries, which the tests use as reference implementations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    col,
    expr,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tidetable.llm.boilerplate_lines import (
    MAX_PAGE_FRACTION,
    MIN_PAGES,
    drop_boilerplate_lines,
)
from tidetable.llm.chat import rotate_perspectives
from tidetable.llm.decontamination import find_overlaps, count_matched_words
from tidetable.llm.html_extraction import extract_main_text
from tidetable.llm.lookups import lookup_join
from tidetable.llm.near_duplicates import near_duplicate_groups
from tidetable.llm.quality import evaluate_quality
from tidetable.llm.sharding import text_bytes, write_shards
from tidetable.llm.shingles import SimilarityConfig
from tidetable.llm.tokenization import encode
from tidetable.llm.web_archive import read_archive, resolve_revisits, write_archive
from tidetable.scratch import materialize, scratch_path
from tidetable.sources.files import read_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode losslessly."""
    encoded = encode(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and an 85% similarity threshold."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across a site's documents, using ``source`` as the site."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(documents, col("source"))


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages
        FROM documents),
    lines AS (
        SELECT *, regexp_replace(line, '^[ \t\x0B\x0C\r]+|[ \t\x0B\x0C\r]+$', '', 'g') AS content
        FROM (SELECT page, source, site_pages, unnest(string_split(text, chr(10))) AS line,
                     generate_subscripts(string_split(text, chr(10)), 1) AS place
              FROM numbered)),
    judged AS (
        SELECT *, content <> '' AND n >= {MIN_PAGES} AND n / site_pages > {MAX_PAGE_FRACTION} AS dropped
        FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS n FROM lines))
    SELECT doc_id, numbered.source,
           CASE WHEN text IS NOT NULL THEN
               coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
           END AS text,
           count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM numbered LEFT JOIN judged USING (page)
    GROUP BY page, doc_id, numbered.source, numbered.text"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicate payloads, and read them back."""
    path = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    records = resolve_revisits(
        materialize(read_archive(spark, path, with_payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and outlier checks."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding the surrounding boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and read back their shard assignments."""
    path = scratch_path(spark, "shards")
    documents = read_table(spark, data_dir, "documents").drop("shard_id")
    shards = write_shards(documents, path).shards.drop("level")
    written = read_parquet(
        spark, path, documents.withColumn("shard_id", expr("0L")).schema
    )
    assignments = written.select("doc_id", text_bytes().alias("n_bytes"), "shard_id")
    joined = lookup_join(assignments, shards, ["shard_id"], "inner")
    return joined.select("doc_id", "n_bytes", *shards.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by matched words and benchmark items."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return overlaps.select(
        "doc_id",
        "n_words",
        count_matched_words("matches").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per participant in each conversation."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))

"""Detect benchmark contamination in training documents using a suffix array per corpus shard.

Each task splits its documents into shards of a few megabytes, builds a suffix array for each, and
looks up every benchmark suffix by binary search. The corpus is scanned once and never shuffled.
Executors tokenize the benchmark and write it to shared storage in size-bounded blocks, which each
task reads sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tidetable.filesystem import Folder
from tidetable.llm.suffix_array import SuffixArray
from tidetable.llm.tasks import add_columns, map_rows
from tidetable.llm.words import Words
from tidetable.scratch import materialize, scratch_path

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BYTES_PER_ITEM = 64
_BLOCK = "item_ids array<string>, ids array<int>, counts array<long>, vocabulary array<binary>"
_FOUND = """n_words long,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and exact ``matches`` for each (``doc_id``, ``text``) row.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. A match is
    a maximal word sequence shared by the document and the ``text`` of a benchmark item. It spans at
    least ``window`` words, or the whole item if that is shorter. Matches are sorted by ``start``
    and include ``length``, ``item_id`` (as a string) and ``item_start``. Positions are zero-based
    word offsets.

    Texts that are null or have no words never match, in either input. Null and duplicate IDs are
    preserved, and each row is searched independently. Other columns are ignored. An empty benchmark
    produces no matches, and an empty corpus produces an empty result.
    """
    texts = documents.select("doc_id", "text")
    overlaps = _search(texts, col("text"), benchmark, window, block_bytes)
    return materialize(
        overlaps.select("doc_id", "n_words", sort_array("matches").alias("matches"))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_overlaps`` finds no match, preserving all columns.

    All benchmark blocks are searched in the same scan that emits the rows, so any benchmark size
    requires a single pass and no join. Persist the result if you read it more than once.
    """
    nested = documents.select(struct("*").alias("document"))
    with_matches = _search(nested, col("document.text"), benchmark, window, block_bytes)
    return with_matches.filter("size(matches) = 0").select("document.*")


def find_longest_matches(overlaps: DataFrame) -> DataFrame:
    """Return each leaked item's longest match across all shards, with its location.

    Ties are broken by the lowest ``doc_id``, then ``start``, then ``item_start``.
    """
    longest_match_expr = (
        "min(struct(-length AS shortness, doc_id, start, item_start, length)) AS best"
    )
    return (
        overlaps.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(expr(longest_match_expr), count("*").alias("n_matches"))
        .select("item_id", "n_matches", "best.*")
        .drop("shortness")
    )


def count_matched_words(matches: Column | str) -> Column:
    """Count the words of a document covered by at least one of its ``matches``."""

    def make_accumulator(total: Column, end: Column) -> Column:
        return struct(total.cast("long").alias("total"), end.cast("long").alias("end"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_accumulator(
            acc["total"] + end - greatest(acc["end"], match["start"]), end
        )

    return aggregate(matches, make_accumulator(lit(0), lit(0)), merge_match)["total"]


def _write_blocks(
    benchmark: DataFrame, block_bytes: int
) -> list[Callable[[], pa.NativeFile]]:
    """Write the tokenized benchmark, one block per file, and return file openers for tasks."""
    spark = benchmark.sparkSession
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "make_valid_utf8(string(item_id)) AS item_id",
        "make_valid_utf8(text) AS text",
        f"octet_length(text) + {_BYTES_PER_ITEM} AS n_bytes",
    )
    (n_bytes,) = items.select(zeroifnull(F.sum("n_bytes"))).first()

    def tokenize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for block in _iter_blocks(rows, block_bytes):
            words = Words.of(
                pa.array([item["text"] for item in block], pa.string()), _SEPARATORS
            )
            yield {
                "item_ids": [item["item_id"] for item in block],
                "ids": words.ids.tolist(),
                "counts": words.counts.tolist(),
                "vocabulary": words.vocabulary.to_pylist(),
            }

    # Every shard reads every block, so coalesce small partitions to avoid writing many small files.
    blocks = map_rows(
        items.coalesce(n_bytes // block_bytes + 1), tokenize_partition, _BLOCK
    )
    folder = Folder(spark, scratch_path(spark, "benchmark"))
    blocks.write.option("maxRecordsPerFile", 1).parquet(
        folder.path, compression="snappy"
    )
    file_names = [name for name in folder.names() if name.endswith(".parquet")]
    return [_make_file_opener(spark, folder.path, name) for name in file_names]


def _iter_blocks(items: Iterator[dict], block_bytes: int) -> Iterator[list[dict]]:
    """Batch a partition's items into blocks. Only single-item blocks can exceed ``block_bytes``."""
    block, current_bytes = [], 0
    for item in items:
        if block and current_bytes + item["n_bytes"] > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item["n_bytes"]
    if block:
        yield block


def _make_file_opener(
    spark: SparkSession, folder: str, name: str
) -> Callable[[], pa.NativeFile]:
    """Return a callable that opens the file from a task.

    The file is read in place, or distributed via ``addFile`` if only Hadoop can access its storage.
    """
    uri = f"{folder}/{name}"
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        spark.sparkContext.addFile(uri)
        return lambda: pa.OSFile(SparkFiles.get(name))
    return partial(_open, uri)


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(quote(uri, "/:@"))
    return filesystem.open_input_file(path)


def _read_blocks(
    openers: list[Callable[[], pa.NativeFile]],
) -> Iterator[tuple[pa.Array, Words]]:
    for open_file in openers:
        with open_file() as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        for block in zip(*table.columns):
            item_ids, word_ids, word_counts, vocabulary = (
                field.values for field in block
            )
            yield item_ids, Words(
                word_ids.to_numpy(), word_counts.to_numpy(), vocabulary
            )


def _search(
    rows: DataFrame, text: Column, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    openers = _write_blocks(benchmark, block_bytes)

    def search_shard(shard: pa.Array) -> tuple:
        shard_words = Words.of(shard, _SEPARATORS)
        suffix_array = SuffixArray(shard_words)
        doc_index_chunks = []
        match_chunks = []
        for item_ids, item_words in _read_blocks(openers):
            matches = suffix_array.matches(item_words, window)
            doc_index_chunks.append(matches.text)
            match_chunks.append(
                pa.StructArray.from_arrays(
                    [
                        matches.start,
                        matches.length,
                        item_ids.take(matches.item),
                        matches.item_start,
                    ],
                    ["start", "length", "item_id", "item_start"],
                )
            )
        if not match_chunks:
            return shard_words.counts, [[]] * len(shard)
        doc_indices = np.concatenate(doc_index_chunks)
        order = np.argsort(doc_indices, kind="stable")
        offsets = np.searchsorted(doc_indices[order], np.arange(len(shard) + 1)).astype(
            np.int32
        )
        sorted_matches = pa.concat_arrays(match_chunks).take(order)
        return shard_words.counts, pa.ListArray.from_arrays(offsets, sorted_matches)

    return add_columns(rows, text, search_shard, _FOUND)

"""Test peak and retained memory usage of Python workers. All input text is synthetic."""

from __future__ import annotations

import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col, repeat

from tests.llm.samples import generate_text
from tests.llm.test_tokenization import published_model
from tidetable.llm.piece_model import PieceModel
from tidetable.llm.tasks import SLICE_BYTES, add_columns
from tidetable.llm.transducer import Encoder

MB = 1 << 20


def arrow_peak_while_learning_words() -> int:
    encoder = Encoder(PieceModel.parse(published_model()))
    for start in range(0, 600_000, 20_000):
        numbers = " ".join(map(str, range(start, start + 20_000)))
        encoder(
            pa.array([numbers.translate(str.maketrans("0123456789", "aeioulnrst"))])
        )
    return pa.default_memory_pool().max_memory()


def test_word_cache_lookups_use_bounded_arrow_memory():
    # Arrow's peak memory counter can't be reset, so measure it in a new process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(arrow_peak_while_learning_words).result() < 40 * MB


def test_encoding_many_uncached_words_uses_bounded_memory():
    encoder = Encoder(PieceModel.parse(published_model()))
    texts = pa.array([generate_text(1, 170_000)])
    tracemalloc.start()
    try:
        encoder(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - retained_bytes < 25 * MB


def test_worker_releases_memory_between_slices(spark):
    def measure_rss_then_allocate(batch_slice: pa.Array) -> list:
        rss_kb = re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[
            1
        ]
        allocations = [pa.repeat(1, MB // 8) for _ in range(200)]
        allocations.clear()
        return [[int(rss_kb) << 10] * len(batch_slice)]

    input_df = spark.range(2, numPartitions=1)
    text_col = repeat(col("id").cast("string"), SLICE_BYTES)
    first, second = add_columns(
        input_df, text_col, measure_rss_then_allocate, "resident long"
    ).collect()
    assert second.resident - first.resident < 50 * MB

"""Helpers for building small test inputs. All text here and in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = """key _key _salt _shares row_key document page site id lines boilerplate computed blocks
    slot count kept peers words parts place matches content part steps own Digest a.b a`b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of three to seven letters, making repeated trigrams unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouklmnrst", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words of ``text`` with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_words):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(full_rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

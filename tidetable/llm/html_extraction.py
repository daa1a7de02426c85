"""Extract the main text of web pages by classifying text blocks with a decision tree.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features".
Features are the word count and link density of a block and its neighbours, plus signals from the
surrounding markup. The tree is trained with Spark ML and applied as a column expression within each
page's row, so extraction needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from tidetable.llm.html_blocks import BlockFeatures, text_blocks
from tidetable.llm.html_examples import generate_example_pages
from tidetable.llm.lookups import unique_column_name
from tidetable.llm.tasks import add_columns
from tidetable.operators.skew import sample_by_hash
from tidetable.scratch import materialize, temporary_path

MAX_TRAINING_BLOCKS = 50_000

_BLOCK_SCHEMA = f"struct<text: string, {', '.join(f'{name}: double' for name in BlockFeatures._fields)}>"


@dataclass(frozen=True)
class DecisionNode:
    """A decision tree split: values <= ``threshold`` go to ``low``, the rest to ``high``.

    Leaves are boolean predictions.
    """

    feature: str
    threshold: float
    low: Tree
    high: Tree


type Tree = DecisionNode | bool


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add ``text`` (the blocks of ``html`` classified as main content) and ``n_chars`` columns.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. If ``tree`` is omitted, one is trained on ``generate_example_pages``.

    Null or empty HTML and pages without main content produce an empty string. Malformed markup is
    parsed on a best-effort basis, and pages are never truncated. Each row is processed
    independently. Existing ``text`` and ``n_chars`` columns are overwritten; others are preserved.
    """
    if tree is None:
        tree = fit_block_tree(label_blocks(generate_example_pages(pages.sparkSession)))
    blocks_col = unique_column_name(pages, "blocks")
    text = array_join(
        F.filter(blocks_col, lambda block: is_content(tree, block))["text"], " "
    )
    extracted = (
        _with_blocks(pages, blocks_col).withColumn("text", text).drop(blocks_col)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return block features and ``is_content`` labels, using ``main_text`` as the ground truth."""
    normalized_text = regexp_replace(
        expr("concat_ws(' ', '', main_text, '')"), r"(?U)\s+", " "
    )
    blocks = _with_blocks(
        pages.select("html", normalized_text.alias("main_text")), "blocks"
    )
    return blocks.selectExpr("main_text", "inline(blocks)").selectExpr(
        "* EXCEPT (main_text)",
        "contains(main_text, concat(' ', text, ' ')) AS is_content",
    )


def fit_block_tree(
    blocks: DataFrame, max_depth: int = 10, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Fit a decision tree on distinct labelled blocks, hash-sampled to at most ``max_blocks``."""
    columns = [*BlockFeatures._fields, "is_content"]
    with temporary_path(blocks.sparkSession, "block-tree") as temp_dir:
        valid_blocks = materialize(blocks.select(columns).dropna(), temp_dir)
        sample = materialize(
            sample_by_hash(valid_blocks, columns, max_blocks), temp_dir
        )
        if sample.isEmpty():
            raise ValueError("there are no labelled blocks to learn from")
        assembler = VectorAssembler(
            inputCols=list(BlockFeatures._fields), outputCol="features"
        )
        training_data = assembler.transform(
            sample.withColumn("label", col("is_content").cast("double"))
        )
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=10, seed=0
        )
        debug_string = classifier.fit(training_data).toDebugString
    return _parse_tree(iter(debug_string.splitlines()[1:]))


def is_content(tree: Tree, block: Column) -> Column:
    """Build a boolean column expression that evaluates ``tree`` on a struct of block features."""
    if isinstance(tree, bool):
        return lit(tree)
    split_condition = block[tree.feature] <= tree.threshold
    return when(split_condition, is_content(tree.low, block)).otherwise(
        is_content(tree.high, block)
    )


def _with_blocks(pages: DataFrame, output_col: str) -> DataFrame:
    def parse_batch(batch: pa.Array) -> list:
        parsed = map(text_blocks, batch.fill_null("").to_pylist())
        return [[[(text, *features) for text, features in blocks] for blocks in parsed]]

    return add_columns(
        pages,
        make_valid_utf8("html"),
        parse_batch,
        f"{output_col} array<{_BLOCK_SCHEMA}>",
    )


def _parse_tree(lines: Iterator[str]) -> Tree:
    """Parse the preorder ``toDebugString`` output, as PySpark only exposes tree nodes as text."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:")) == 1
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    low = _parse_tree(lines)
    _ = next(lines)
    high = _parse_tree(lines)
    return DecisionNode(
        BlockFeatures._fields[int(feature_index)], float(threshold), low, high
    )

"""Quality filtering with thresholds per language and source, using only built-in functions.

A document must pass two fixed base rules and must not be an outlier in its peer group (documents
with the same language and source). Quartiles come from mergeable sketches, one per language,
source and signal. A source with too few documents falls back to language-level thresholds, which
are computed by merging the sketches of that language's sources.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    nvl,
    octet_length,
    replace,
    split,
    struct,
    when,
)

from tidetable.llm.lookups import lookup_join, row_key, exclude_keys
from tidetable.llm.quantiles import merge, estimate_quantiles, build_quantile_sketches
from tidetable.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A SQL ratio of a document's counts, flagged as an outlier when far above its peer group.

    Most clean text has no symbols or repetition, so the interquartile range (IQR) is often zero.
    ``least_spread`` sets a minimum IQR so that a single symbol doesn't make a document an outlier.
    """

    name: str
    ratio: str
    least_spread: float
    low_is_suspect: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Base rules and outlier settings. Thresholds lie ``fence`` IQRs beyond the peer quartiles.

    ``accuracy`` is the maximum relative error of a quartile. Quartiles, and therefore results, are
    deterministic across runs and independent of partitioning.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars / n_words", 0.5, low_is_suspect=True),
        QualitySignal("symbols", "n_symbols / n_words", 0.03),
        QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.12),
        QualitySignal("repeated_words", "n_repeat_words / n_words", 0.15),
    )
    fence: float = 3.0
    min_peers: int = 30
    accuracy: float = 0.001


_OTHER_BLANKS, _SYMBOLS = "\t\n\x0b\x0c\r", "#*$%&|<>"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Sorting makes identical trigrams adjacent. Integers sort faster than strings, so trigrams are
# first sorted as packed (hash, position) values. Only those sharing a hash are compared as strings.
_WINDOW_STEPS = {
    "hashed": """
        sort_array(transform(
            slice(words, 3, size(words)),
            (third, place) ->
                shiftleft(bigint(hash(words[place], words[place + 1], third)), 32) | place))""",
    "suspects": """
        filter(hashed, (key, i) -> shiftright(key ^ get(hashed, i + 1), 32) = 0
                                OR shiftright(key ^ get(hashed, i - 1), 32) = 0)""",
    "windows": """
        sort_array(transform(
            transform(suspects, key -> int(pmod(key, shiftleft(1L, 32)))),
            at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram,
                         at AS place)))""",
}
# Count the distinct word positions covered by pairs of identical trigrams.
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(sequence(0, size(windows)), i -> get(windows, i).gram = get(windows, i + 1).gram),
        i -> concat(sequence(windows[i].place, windows[i].place + 2),
                    sequence(windows[i + 1].place, windows[i + 1].place + 2))))))"""


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id`` and:

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their length in code points;
    - ``n_symbols``, the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in trigrams that occur more than once in the text;
    - ``base_failed``, ``kept``, and ``outliers``, which lists the signals outside their thresholds.

    Null and empty texts have zero counts and fail the base rules. A null language or source is
    grouped like any other value. Duplicate rows each count towards the peer group and get the same
    result. Values exactly at a threshold pass. Other columns are ignored, and empty input returns
    an empty result.
    """
    return _apply_quality_rules(documents, rules).select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def keep_good_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    rejected = (
        _apply_quality_rules(documents, rules)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    return exclude_keys(documents, row_key("lang", "source"), rejected)


def compute_quality_thresholds(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_peers`` and each signal's ``low`` and ``high`` per ``lang`` and ``source``."""
    return _compute_thresholds(_materialize_counts(documents, rules), rules).select(
        "peers.*", "limits.*"
    )


def _materialize_counts(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute and materialize per-document counts so that the texts are scanned only once."""
    peer_group = struct(col("lang").alias("lang"), col("source").alias("source"))
    text = nvl("text", lit(""))
    tokenized = documents.select(
        row_key("lang", "source"),
        peer_group.alias("peers"),
        array_remove(split(_replace_chars(text, _OTHER_BLANKS, " "), " "), "").alias(
            "words"
        ),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
        ).alias("lines"),
        (octet_length(text) - octet_length(_replace_chars(text, _SYMBOLS, ""))).alias(
            "n_symbols"
        ),
    )
    for name, step_sql in _WINDOW_STEPS.items():
        tokenized = tokenized.withColumn(name, expr(step_sql))
    counts = tokenized.selectExpr(
        "row_key",
        "peers",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_REPEAT_WORDS_SQL}) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return materialize(counts.withColumn("base_failed", too_short | too_repetitive))


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    """Replace each of ``chars`` with a literal search, which is faster than one regex pass."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(replacement)), chars, text
    )


def _compute_thresholds(counts: DataFrame, rules: QualityRules) -> DataFrame:
    ratios = map_from_arrays(
        lit([signal.name for signal in rules.signals]),
        array(*(expr(signal.ratio).cast("double") for signal in rules.signals)),
    )
    passed = counts.filter("NOT base_failed")
    values = passed.select("peers", explode(ratios).alias("signal", "value"))
    source_sketches = materialize(
        build_quantile_sketches(values, ["peers", "signal"], rules.accuracy)
    )
    language = struct("peers.lang").alias("language")
    lang_sketches = merge(source_sketches.select("*", language), ["language", "signal"])

    source_bounds = (
        _compute_iqr_bounds(source_sketches, "peers", rules)
        .toDF("peers", "own")
        .select("*", language)
    )
    lang_bounds = _compute_iqr_bounds(lang_sketches, "language", rules).toDF(
        "language", "pooled"
    )
    thresholds = expr(f"IF(own.n_peers >= {rules.min_peers:d}, own, pooled)")
    joined = lookup_join(
        materialize(source_bounds), lang_bounds, ["language"], "inner", ["peers"]
    )
    return joined.select("peers", thresholds.alias("limits"))


def _compute_iqr_bounds(
    sketches: DataFrame, group_col: str, rules: QualityRules
) -> DataFrame:
    """Return each group with a struct of ``n_peers`` and each signal's ``low`` and ``high``."""

    def compute_bounds(signal: QualitySignal) -> Column:
        q1, q3 = (
            F.max(when(col("signal") == signal.name, col(quartile)))
            for quartile in ("first", "third")
        )
        margin = rules.fence * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.low_is_suspect else lit(None).cast("double")
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    quartiles = estimate_quantiles(
        sketches, [group_col, "signal"], first=0.25, third=0.75
    )
    n_peers = F.max("n_values").alias("n_peers")
    return quartiles.groupBy(group_col).agg(
        struct(n_peers, *map(compute_bounds, rules.signals))
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    def name_if_outlier(signal: QualitySignal) -> Column:
        ratio = expr(signal.ratio)
        bounds = col("limits")[signal.name]
        return when((ratio < bounds["low"]) | (ratio > bounds["high"]), signal.name)

    counts = _materialize_counts(documents, rules)
    joined = lookup_join(
        counts, _compute_thresholds(counts, rules), ["peers"], "left", ["row_key"]
    )
    outliers = concat_ws(",", *map(name_if_outlier, rules.signals))
    evaluated = joined.withColumn(
        "outliers", when(col("base_failed"), "").otherwise(outliers)
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND outliers = ''"))

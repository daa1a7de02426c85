"""Mergeable quantile sketches stored as DataFrame rows, using only built-in functions.

Implements DDSketch (Masson, Rim and Lee): values are counted in logarithmically spaced buckets,
and sketches are merged by summing their counts. The algorithm is deterministic, so quantiles
don't depend on partitioning or task retries.

A sketch has one row per non-empty bucket: its keys, ``bucket``, ``n_values``, and the maximum
``value`` in the bucket. At 0.1% relative accuracy that is at most 2,305 rows per power of ten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnan, lit, log, struct, when


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], accuracy: float
) -> DataFrame:
    """Build one sketch of the ``value`` column per key, ignoring nulls and NaN."""
    if accuracy <= 0:
        raise ValueError("accuracy must be positive")
    value = col("value").cast("double")
    bucket_index = ceil(log(1.0 + accuracy, F.abs(value)))
    bucket = struct((value < 0).alias("negative"), bucket_index.alias("step"))
    bucketed = df.filter(value.isNotNull() & ~isnan(value)).select(
        *keys, bucket.alias("bucket"), lit(1).alias("n_values"), value.alias("value")
    )
    return merge(bucketed, keys)


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is identical to a sketch of the combined values."""
    return sketches.groupBy(*keys, "bucket").agg(
        F.sum("n_values").alias("n_values"), F.max("value").alias("value")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``n_values`` and one quantile column per named probability for each key.

    Each estimate is the smallest value whose cumulative fraction reaches the probability. It is
    always an observed value, and its error is bounded by the sketch's relative accuracy.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("n_values").over(key_window.orderBy("value"))
    cdf = sketches.withColumn(
        "reached", cumulative_count / F.sum("n_values").over(key_window)
    )
    quantile_cols = (
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n_values").alias("n_values"), *quantile_cols)

"""Simple aggregation-based models for traffic forecasting, anomaly scoring and imputation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_avgx,
    regr_avgy,
    regr_slope,
    stddev_pop,
    when,
)

from tidetable.functions.times import HOUR, explode_hours, floor_time
from tidetable.scratch import materialize

_HOUR_OF_DAY = "pmod(unix_seconds(hour_start) DIV 3600, 24) AS hour_of_day"
# Day 0 of the epoch was a Thursday.
_IS_WEEKEND = "pmod(unix_seconds(hour_start) DIV 86400 + 3, 7) >= 5 AS is_weekend"


@dataclass(frozen=True)
class Period:
    """Training range ``[start, split)`` and scoring range ``[split, end)``, in whole UTC hours."""

    start: datetime
    split: datetime
    end: datetime

    def covers(self, time_col: str) -> Column:
        """Return a predicate for timestamps in the training or scoring range."""
        return (col(time_col) >= self.start) & (col(time_col) < self.end)


def shard_load_forecast(records_df: DataFrame, period: Period) -> DataFrame:
    """Return predicted and actual record counts per scoring hour for each shard seen in training.

    The prediction is the median of three estimates, which limits the effect of one poor estimate:

    * the shard's mean for that hour of day, which assumes little but ignores weekly seasonality;
    * its median for that hour and day type (weekday or weekend), which is robust to spikes;
    * its share of the stream's median for that hour and day type, stable for low-volume shards.
    """
    hourly_counts_df = materialize(
        records_df.filter(period.covers("arrival_ts"))
        .groupBy("shard_id", floor_time("arrival_ts", HOUR).alias("hour_start"))
        .count()
    )
    is_training = col("hour_start") < period.split
    shards_df = hourly_counts_df.filter(is_training).select("shard_id").distinct()
    calendar_df = shards_df.select(
        "*", explode_hours(period.start, period.end).alias("hour_start")
    )
    shard_window = "PARTITION BY shard_id"
    seasonal_window = "PARTITION BY shard_id, hour_of_day, is_weekend"
    return (
        calendar_df.join(hourly_counts_df, ["shard_id", "hour_start"], "left")
        .selectExpr(
            "*", "coalesce(count, 0) AS actual_records", _HOUR_OF_DAY, _IS_WEEKEND
        )
        .withColumn("seen", when(is_training, col("actual_records")))
        .selectExpr("*", "sum(seen) OVER (PARTITION BY hour_start) AS stream_seen")
        .selectExpr(
            "*",
            f"avg(seen) OVER ({shard_window}, hour_of_day) AS plain",
            f"median(seen) OVER ({seasonal_window}) AS own",
            f"""median(stream_seen) OVER ({seasonal_window})
                * sum(seen) OVER ({shard_window}) / sum(stream_seen) OVER ({shard_window}) AS pooled""",
        )
        .filter(~is_training)
        .selectExpr(
            "shard_id",
            "hour_start",
            "actual_records",
            "IF(own IS NULL, plain, sort_array(array(plain, own, pooled))[1]) AS predicted_records",
        )
    )


def volume_anomalies(
    changes_df: DataFrame, operations: Sequence[str], period: Period
) -> DataFrame:
    """Compute a volume z-score per operation and scoring hour against its hour-of-day baseline.

    Hours without changes count as 0, so gaps in traffic are also scored. The standard deviation
    has a lower bound of 1, and rows are deduplicated by ``seq``.
    """
    events_df = (
        changes_df.filter(
            period.covers("event_time") & col("operation").isin(*operations)
        )
        .select("seq", "operation", floor_time("event_time", HOUR).alias("hour_start"))
        .distinct()
    )
    calendar_df = (
        changes_df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([*operations])).alias("operation"))
        .select(
            "operation", explode_hours(period.start, period.end).alias("hour_start")
        )
    )
    is_training = col("hour_start") < period.split
    training_count = when(is_training, col("change_count"))
    hour_window = Window.partitionBy("operation", "hour_of_day")
    return (
        events_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("operation", "hour_start")
        .agg(count("seq").alias("change_count"))
        .selectExpr("*", _HOUR_OF_DAY)
        .withColumn("expected", avg(training_count).over(hour_window))
        .withColumn(
            "spread", greatest(stddev_pop(training_count).over(hour_window), lit(1.0))
        )
        .filter(~is_training)
        .selectExpr(
            "* EXCEPT (hour_of_day)", "(change_count - expected) / spread AS score"
        )
    )


def fit_linear_regression(
    training_df: DataFrame, target_col: str, feature_col: str
) -> Column:
    """Return an expression predicting ``target_col`` from ``feature_col`` by least squares.

    The prediction is the target mean if the feature is constant, and null without training rows.
    """
    slope, mean_target, mean_feature = training_df.agg(
        regr_slope(target_col, feature_col),
        regr_avgy(target_col, feature_col),
        regr_avgx(target_col, feature_col),
    ).first()
    if mean_target is None:
        return lit(None).cast("double")
    if slope is None or not math.isfinite(slope):
        return lit(mean_target)
    return mean_target + slope * (col(feature_col) - mean_feature)

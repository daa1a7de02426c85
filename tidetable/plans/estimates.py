"""Approximate aggregations and simple models for capacity and data layout planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.times import utc
from tidetable.plans.dataset import MEMBER_VALUES, PERSON, Dataset
from tidetable.plans.sql_terms import CHANGES
from tidetable.reports import delivery, forecasts, shards
from tidetable.reports.forecasts import Period
from tidetable.reports.profile import column_profile
from tidetable.scratch import materialize

LAG_PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# Midpoint between the key frequency that must be reported (2%) and the one that must not (1%).
HOT_KEY_MIN_FRACTION = 0.015
FORECAST_PERIOD = Period(
    start=utc(2025, 3, 1), split=utc(2025, 3, 13), end=utc(2025, 3, 15)
)
ANOMALY_PERIOD = Period(
    start=utc(2025, 3, 1), split=utc(2025, 3, 8), end=utc(2025, 3, 15)
)
# Split members with a finite salary into training and test sets by id.
SALARY_SPLIT_EXPR = """
    CASE WHEN (abs(salary) < double('inf')) IS NOT TRUE THEN 'fill'
         WHEN endswith(id, '0') OR endswith(id, '5') THEN 'test' ELSE 'train' END"""


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per source table, daily and overall."""
    return delivery.estimate_changed_keys(Dataset(spark, data_dir).changes())


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 replication lag per shard and day."""
    return delivery.lag_percentiles(Dataset(spark, data_dir).changes(), LAG_PERCENTILES)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot partition keys in each shard."""
    return shards.estimate_hot_keys(
        Dataset(spark, data_dir).table("stream_records"), HOT_KEY_MIN_FRACTION
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog statistics for the member table's columns."""
    return column_profile(
        Dataset(spark, data_dir).members().state(), ["id", *MEMBER_VALUES]
    )


def shard_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two days of hourly load per shard from the preceding twelve days."""
    records_df = Dataset(spark, data_dir).table("stream_records")
    return forecasts.shard_load_forecast(records_df, FORECAST_PERIOD)


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the second week's hourly person change counts against the first week's baseline."""
    changes_df = Dataset(spark, data_dir).changes(source=PERSON)
    return forecasts.volume_anomalies(
        changes_df, ["insert", "update", "delete"], ANOMALY_PERIOD
    )


CHANGE_VOLUME_ANOMALIES_SQL = f"""WITH {CHANGES},
calendar AS (
    SELECT unnest(['insert', 'update', 'delete']) AS operation, range AS hour_start
    FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-15', INTERVAL 1 HOUR)),
counted AS (
    SELECT operation, hour_start, count(DISTINCT seq) AS change_count
    FROM calendar
    LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM person_changes)
        USING (operation, hour_start)
    GROUP BY ALL),
learned AS (
    SELECT operation, hour(hour_start) AS hour_of_day, avg(change_count) AS expected,
        greatest(stddev_pop(change_count), 1) AS spread
    FROM counted WHERE hour_start < TIMESTAMP '2025-03-08' GROUP BY ALL)
SELECT operation, hour_start, change_count, expected, spread,
    (change_count - expected) / spread AS score
FROM counted JOIN learned USING (operation)
WHERE hour_of_day = hour(hour_start) AND hour_start >= TIMESTAMP '2025-03-08'"""


def salary_backfill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salary from age for each member with a known age, to impute missing salaries."""
    members_df = Dataset(spark, data_dir).members().state().filter("age IS NOT NULL")
    split_df = materialize(
        members_df.selectExpr("id", "age", "salary", f"{SALARY_SPLIT_EXPR} AS row_use")
    )
    prediction = forecasts.fit_linear_regression(
        split_df.filter("row_use = 'train'"), "salary", "age"
    )
    return split_df.withColumn("predicted_salary", prediction)

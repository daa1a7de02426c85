"""Tests that skew operators match standard joins and windows while keeping partitions small."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lead, spark_partition_id, zeroifnull

from tests.comparing import assert_same_rows, get_physical_plan, plain_rows
from tidetable.operators import skew
from tidetable.operators.merge import keep_latest
from tidetable.session import scoped_settings

NUM_ROWS = 30_000
# Simulate the partitioning of a large job: no partition coalescing and no broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key",
        "nullif(pmod(hash(id), 5), 0) AS time",
        "id AS seq",
        "IF(id % 2000 < 1200, NULL, hash(id, 1)) AS value",
    )


def max_partition_fraction(df) -> float:
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in partition_sizes.collect()) / NUM_ROWS


def build_scans():
    value = col("value")
    return {
        "last": skew.last_preceding(value),
        "next": skew.next_value(col("seq")),
        "greatest": skew.max_preceding(value),
        "total": skew.sum_preceding(value),
    }


def test_scan_in_order_matches_window_functions(rows):
    ordered_window = Window.partitionBy("key").orderBy("time", "seq")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        last("value", ignorenulls=True).over(preceding_window),
        lead("seq").over(ordered_window),
        F.max("value").over(preceding_window),
        zeroifnull(F.sum("value").over(preceding_window)),
    )
    actual_df = skew.scan_in_order(rows, ["key"], ["time", "seq"], **build_scans())
    assert_same_rows(plain_rows(actual_df), plain_rows(expected_df))


def test_scan_in_order_distributes_hot_keys_across_partitions(spark, rows):
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_fraction(
                skew.scan_in_order(rows, ["key"], ["time", "seq"], **build_scans())
            )
            < 0.1
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "id * 2 AS detail")
    actual_df = skew.salted_join(rows, lookup_df, ["key"], how, ["seq"])
    assert_same_rows(
        plain_rows(actual_df), plain_rows(rows.join(lookup_df, "key", how))
    )


def test_salted_join_matches_int_and_bigint_keys(spark, rows):
    lookup_df = spark.range(1).selectExpr("int(id) AS key")
    actual_df = skew.salted_join(rows, lookup_df, ["key"], "inner", ["seq"])
    assert actual_df.count() == rows.filter("key = 0").count()


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, rows):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS detail")
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_fraction(
                skew.salted_join(rows, lookup_df, ["key"], "left", ["seq"])
            )
            < 0.1
        )


def test_keep_latest_applies_window_group_limit_before_shuffle(rows):
    plan = get_physical_plan(keep_latest(rows, ["key"], ["seq"]), "simple")
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_sample_by_hash_shuffle_size_does_not_grow_with_input_partitions(spark):
    def count_shuffled_rows(num_partitions: int) -> int:
        with scoped_settings(spark, LARGE_SCALE_CONF):
            ids_df = spark.range(
                0, 500 * num_partitions, numPartitions=num_partitions
            ).selectExpr("hash(id) AS id")
            sample_df = skew.sample_by_hash(ids_df, ["id"], 200)
            assert 150 <= len(sample_df.collect()) <= 200
        plan_node = sample_df._jdf.queryExecution().executedPlan()
        while plan_node.nodeName() != "Exchange":
            plan_node = plan_node.children().head()
        return plan_node.metrics().apply("shuffleRecordsWritten").value()

    assert all(count_shuffled_rows(num_partitions) < 250 for num_partitions in (4, 100))

"""Tests for prefiltered joins (``sieve=True``) against lookup tables too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, plain_rows
from tests.llm.samples import documents, with_conflicting_columns
from tidetable.llm import lookups
from tidetable.llm.lookups import lookup_join, row_key, exclude_keys
from tidetable.scratch import materialize
from tidetable.session import scoped_settings

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "bits", [lookups.SIEVE_BITS, 256, 8], ids=["roomy", "crowded", "full"]
)
def test_prefilter_does_not_change_join_result(
    spark, without_broadcasts, monkeypatch, how, bits
):
    monkeypatch.setattr(lookups, "SIEVE_BITS", bits)
    # The join keys differ in type, are skewed (a third share one) and have nulls on both sides.
    key_expr = "int(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END) AS key"
    input_df = spark.range(900).selectExpr("id AS bits", key_expr)
    lookup_df = spark.range(100).selectExpr("nullif(7 * id, 0) AS key", "id AS page")
    joined = lookup_join(input_df, lookup_df, ["key"], how, ["bits"], sieve=True)
    expected = input_df.join(lookup_df, "key", how)
    assert joined.dtypes == expected.dtypes
    assert_same_rows(plain_rows(joined), plain_rows(expected))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_unmatched_rows_are_not_shuffled(spark, without_broadcasts, how):
    input_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "string(id) AS text")
    )
    lookup_df = spark.range(0, 20_000, 200).toDF("key")
    with scoped_settings(spark, STATIC_PLAN_CONF):
        joined = lookup_join(input_df, lookup_df, ["key"], how, sieve=True)
        joined.collect()
    assert (
        200 <= count_shuffled_rows(joined._jdf.queryExecution().executedPlan()) <= 210
    )


def test_exclude_keys_preserves_schema_and_remaining_rows(spark, without_broadcasts):
    rows = [(None, "a"), (None, "b"), (1, None), (1, ""), (2, "c"), (2, "c"), (3, "a")]
    input_df = with_conflicting_columns(documents(spark, rows))
    excluded_df = input_df.filter(col("text").isNull() | (col("text") == "a"))
    result = exclude_keys(input_df, row_key(), excluded_df.select(row_key()))
    assert result.dtypes == input_df.dtypes
    assert_same_rows(plain_rows(result), plain_rows(input_df.exceptAll(excluded_df)))

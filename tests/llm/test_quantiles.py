"""Test quantile sketches against exact quantiles from sorted lists."""

from __future__ import annotations

import math
import random

import pytest

from tests.comparing import plain_rows
from tidetable.llm.quantiles import merge, estimate_quantiles, build_quantile_sketches

ROW_SCHEMA = "name string, part int, value double"
PROBABILITIES = {"least": 0.0, "first": 0.25, "third": 0.75, "greatest": 1.0}


def generate_sample_values() -> dict[str | None, list[float]]:
    rng = random.Random(0)
    return {
        "wide": [rng.lognormvariate(0, 4) for _ in range(6_000)],
        "signed": [rng.gauss(0, 1) for _ in range(6_000)],
        "mostly zero": [0.0] * 70 + [rng.random() for _ in range(30)],
        None: [2.5],
    }


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (name, i % 7, value)
        for name, samples in generate_sample_values().items()
        for i, value in enumerate([*samples, None, math.nan])
    ]
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_quantiles_are_within_relative_error_bound(values):
    estimates = estimate_quantiles(
        build_quantile_sketches(values, ["name"], 0.01), ["name"], **PROBABILITIES
    ).collect()
    sorted_samples = {
        name: sorted(samples) for name, samples in generate_sample_values().items()
    }
    assert {row.name: row.n_values for row in estimates} == {
        n: len(v) for n, v in sorted_samples.items()
    }
    for row in estimates:
        for column, probability in PROBABILITIES.items():
            exact = sorted_samples[row.name][
                max(math.ceil(probability * row.n_values) - 1, 0)
            ]
            assert row[column] == pytest.approx(exact, rel=0.01)


def test_merged_sketches_equal_the_sketch_of_all_values(values):
    partial_sketches_df = build_quantile_sketches(
        values.repartition(11), ["name", "part"], 0.01
    )
    full_sketches_df = build_quantile_sketches(values.coalesce(1), ["name"], 0.01)
    assert set(merge(partial_sketches_df, ["name"]).collect()) == set(
        full_sketches_df.collect()
    )


def test_sketch_size_is_bounded_for_large_input(spark):
    input_df = spark.range(500_000).selectExpr("1 + 9 * id / 500000 AS value")
    assert build_quantile_sketches(input_df, [], 0.001).count() <= 2_305


def test_empty_input_returns_no_quantiles(spark):
    empty_sketches_df = build_quantile_sketches(
        spark.createDataFrame([], ROW_SCHEMA), ["name"], 0.01
    )
    assert (
        plain_rows(estimate_quantiles(empty_sketches_df, ["name"], **PROBABILITIES))
        == []
    )

"""Test each built-in query against reference SQL or custom checks on clean, dirty and empty data."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests import purposes
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    plain_rows,
)
from tidetable.plans import get_queries

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(query, data_dir: str) -> Result:
        df = query(spark.newSession(), data_dir)
        return Result(df.columns, plain_rows(df), get_physical_plan(df))

    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(
            run_query, query, request.getfixturevalue(dataset)
        )
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_dir", "untidy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", get_queries().values(), ids=lambda query: query.__name__
)
def test_query_returns_expected_results(request, results, query, dataset):
    result = results[query, dataset].result()
    assert result.rows or dataset == "empty_dir"
    db = connect_duckdb(request.getfixturevalue(dataset))
    if reference_sql := getattr(
        inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None
    ):
        expected = db.sql(reference_sql)
        assert result.columns == list(expected.columns)
        assert_same_rows(result.rows, expected.fetchall())
    else:
        getattr(purposes, query.__name__)(result.rows, db)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in result.plan]

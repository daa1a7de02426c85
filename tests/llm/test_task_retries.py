"""Test that retrying tasks that fail partway through does not change the results."""

from __future__ import annotations

import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidetable import build_session
from tidetable.llm.boilerplate_lines import drop_boilerplate_lines
from tidetable.llm.decontamination import drop_contaminated
from tidetable.llm.near_duplicates import near_duplicate_groups
from tidetable.llm.quality import keep_good_documents
from tidetable.llm.queries import read_table
from tidetable.llm.sharding import write_shards
from tidetable.llm.web_archive import read_archive, write_archive
from tidetable.scratch import scratch_path
from tidetable.session import run_concurrently


def fail_first_attempt(df: DataFrame, marker_path: str) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits some batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                Path(marker_path).touch()
                raise OSError("this failure is made up for the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def outcomes(data_dir: str, folder: str) -> dict[str, tuple[bool, bool]]:
    """Run each operator with and without injected task failures.

    Return two flags per operator: whether a task failed, and whether both runs produced the same
    non-empty result.
    """
    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    spark = build_session("task-retries", "local[4,4]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    documents_df, pages_df, benchmark_df = (
        read_table(spark, data_dir, name)
        for name in ("documents", "pages", "benchmark")
    )

    def round_trip_archive(df: DataFrame) -> DataFrame:
        write_archive(df, path := scratch_path(spark, "archive"), file_bytes=50_000)
        return read_archive(spark, path, with_payloads=False)

    def round_trip_shards(df: DataFrame) -> DataFrame:
        write_shards(df, path := scratch_path(spark, "shards"), max_bytes=300_000)
        return spark.read.parquet(path)

    operators = {
        "near_duplicates": (documents_df, near_duplicate_groups),
        "quality": (documents_df, keep_good_documents),
        "lines": (documents_df, lambda df: drop_boilerplate_lines(df, col("source"))),
        "decontamination": (
            documents_df,
            lambda df: drop_contaminated(df, benchmark_df),
        ),
        "archive": (pages_df, round_trip_archive),
        "shards": (documents_df, round_trip_shards),
    }

    def run_case(case: tuple[str, bool]) -> Counter:
        name, with_failure = case
        df, operator = operators[name]
        input_df = fail_first_attempt(df, f"{folder}/{name}") if with_failure else df
        return Counter(operator(input_df).collect())

    cases = [
        (name, with_failure) for name in operators for with_failure in (False, True)
    ]
    try:
        results = dict(zip(cases, run_concurrently(spark, run_case, cases)))
    finally:
        spark.stop()
    return {
        name: (
            Path(folder, name).exists(),
            results[name, True] == results[name, False] != Counter(),
        )
        for name in operators
    }


def test_task_retries_do_not_change_results(corpus_dir, tmp_path):
    # The task attempt limit is fixed at session startup, so this session needs its own process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(outcomes, corpus_dir, str(tmp_path)).result()
    assert results == dict.fromkeys(results, (True, True))

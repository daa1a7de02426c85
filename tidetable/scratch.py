"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They outlive any executor, cut the lineage
of iterative jobs, and tell the planner their true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidetable.filesystem import Folder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory. Only local mode falls back to a temporary directory."""
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidetable-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for results that must outlive the calling function."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    parent = Folder(spark, get_scratch_dir(spark))
    name = f"{label}-{parent.fresh_name()}"
    try:
        yield f"{parent.path}/{name}"
    finally:
        parent.remove_if_own(name)


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``parent_dir`` or the scratch directory, and read it back."""
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else scratch_path(spark, "rows")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(batch: DataFrame) -> Iterator[DataFrame]:
    """Stage a micro-batch as temporary Parquet files so it can be reused without recomputation.

    Spark's cache would hold it uncompressed, in one block per partition that a task reads in full.
    These files are compressed and split by size, like any other input.
    """
    spark = batch.sparkSession
    with temporary_path(spark, "batch") as path:
        batch.write.parquet(path, compression="zstd")
        yield spark.read.schema(batch.schema).parquet(path)

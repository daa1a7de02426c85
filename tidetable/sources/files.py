"""Tables stored as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidetable.session import get_shuffle_partitions


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. An explicit schema is enforced and skips inference."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def estimate_task_count(df: DataFrame) -> int:
    """Return the greater of the input partition and core counts, capped at shuffle partitions."""
    spark = df.sparkSession
    parallelism = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return min(parallelism, get_shuffle_partitions(spark))


def get_repartition_count(df: DataFrame) -> int | None:
    """Return the core count if ``df`` has at most half that many partitions, otherwise ``None``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores if df.rdd.getNumPartitions() * 2 <= cores else None


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work."""
    num_partitions = get_repartition_count(df)
    return df.repartition(num_partitions, *columns) if num_partitions else df

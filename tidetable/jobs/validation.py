"""Reconcile a replica against a fresh extract of its source and repair mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tidetable.operators.history import compare_rows
from tidetable.operators.merge import DELETE, OP
from tidetable.sources.files import read_parquet
from tidetable.table import KeyedTable

_MISMATCH_TYPE_SQL = "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra' ELSE 'differing' END"


def find_mismatches(replica: KeyedTable, source_df: DataFrame) -> DataFrame:
    """Return each mismatched key with its ``problem``, ``source_<value>`` and ``replica_<value>``.

    ``problem`` is missing, extra or differing. Only the columns in ``source_df`` are compared.
    """
    keys = replica.spec.keys
    value_columns = [name for name in source_df.columns if name not in keys]
    comparison_columns = (
        col(side)[name].alias(f"{prefix}_{name}")
        for prefix, side in (("source", "new"), ("replica", "old"))
        for name in value_columns
    )
    diff_df = compare_rows(replica.read(), source_df, keys, value_columns)
    mismatch_type = expr(_MISMATCH_TYPE_SQL).alias("problem")
    return diff_df.filter("change_kind <> 'unchanged'").select(
        *keys, mismatch_type, *comparison_columns
    )


def validate_replica(
    replica_path: str, source_df: DataFrame, report_path: str, repair: bool = False
) -> DataFrame:
    """Write the ``find_mismatches`` report to a new directory and return it.

    With ``repair``, only the reported keys are rewritten, in a single commit. The replica is then
    revalidated, raising an error if mismatches remain. Its writer must be paused while this runs.
    """
    spark = source_df.sparkSession
    replica = KeyedTable(spark, replica_path)
    mismatches_df = find_mismatches(replica, source_df)
    mismatches_df.write.parquet(report_path)
    report_df = read_parquet(spark, report_path, mismatches_df.schema)
    if repair and not report_df.isEmpty():
        replica.upsert(_build_repair_batch(replica, report_df, source_df.columns))
        if mismatch_count := find_mismatches(
            KeyedTable(spark, replica_path), source_df
        ).count():
            raise RuntimeError(
                f"{replica_path} still differs from its source in {mismatch_count} keys"
            )
    return report_df


def _build_repair_batch(
    replica: KeyedTable, report_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Build repair rows that inherit the existing ordering values, so later changes still apply."""
    keys = [*replica.spec.keys]
    source_values = (
        col(f"source_{name}").alias(name) for name in columns if name not in keys
    )
    operation = when(col("problem") == "extra", DELETE).otherwise("repair")
    ordering_columns = [name for name in replica.spec.order_by if name not in columns]
    ordering_df = replica.snapshot().entries(report_df).select(*keys, *ordering_columns)
    return report_df.select(*keys, *source_values, operation.alias(OP)).join(
        ordering_df, keys, "left"
    )

"""Column statistics for choosing partition and sort columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from tidetable.functions.sql_text import identifier, literal
from tidetable.reports.delivery import PERCENTILE_ACCURACY, SKETCH_BITS


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count and median.

    The median is null for non-numeric columns. The input is scanned once, and each task emits
    only fixed-size sketches.
    """

    def column_stats_sql(name: str) -> str:
        quoted_col = identifier(name)
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        median_sql = (
            f"percentile_approx({quoted_col}, 0.5, {PERCENTILE_ACCURACY})"
            if is_numeric
            else "NULL"
        )
        # Hash the values because the HLL sketch supports few types and ignores empty strings.
        sketch_sql = f"hll_sketch_agg(IF({quoted_col} IS NULL, NULL, xxhash64({quoted_col})), {SKETCH_BITS})"
        return f"""struct(
            {literal(name)} AS col_name, count(*) AS row_count,
            count(*) - count({quoted_col}) AS null_count,
            hll_sketch_estimate({sketch_sql}) AS approx_distinct, double({median_sql}) AS approx_median)"""

    profiles = expr(f"array({', '.join(map(column_stats_sql, columns))}) AS profiles")
    return df.agg(profiles).selectExpr("inline(profiles)")

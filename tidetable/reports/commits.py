"""Commit statistics, change auditing and table reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import NumericType

from tidetable.functions.sql_text import identifier, literal
from tidetable.functions.sums import finalize_sum, partial_sums
from tidetable.operators.history import History, compare_rows
from tidetable.operators.merge import COMMIT_TIME, VERSION

# Predicates that classify a written row by its before and after images.
_CHANGE_CONDITIONS = {
    "inserted": "old IS NULL AND new IS NOT NULL",
    "updated": "old <> new",
    "deleted": "old IS NOT NULL AND new IS NULL",
    "unchanged": "old <=> new",
}
# Reconciliation outcome for each change kind in a diff from expected to actual rows.
_OUTCOME_BY_CHANGE_KIND = {
    "unchanged": "matching",
    "updated": "differing",
    "deleted": "missing",
    "inserted": "extra",
}


def count_changes_by_commit(history: History) -> DataFrame:
    """Count the rows that each commit actually inserted, updated, deleted or left unchanged."""
    counts_df = (
        history.transitions()
        .groupBy(VERSION)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {kind}")
                for kind, condition in _CHANGE_CONDITIONS.items()
            )
        )
    )
    commits_df = history.commits.select(VERSION, "operation")
    return commits_df.join(counts_df, VERSION, "left").fillna(0, [*_CHANGE_CONDITIONS])


def write_statuses(history: History) -> DataFrame:
    """Return each version's ``row_count`` and ``write_status`` (committed, failed or running).

    An uncommitted write is considered failed once a later version has committed.
    """
    row_counts_df = history.log.groupBy(VERSION).count()
    return row_counts_df.join(history.commits, VERSION, "full_outer").selectExpr(
        VERSION,
        f"""CASE WHEN {COMMIT_TIME} IS NOT NULL THEN 'committed'
                 WHEN count({COMMIT_TIME}) OVER (ORDER BY {VERSION} DESC) > 0 THEN 'failed'
                 ELSE 'running' END AS write_status""",
        "coalesce(count, 0) AS row_count",
    )


def totals_by_version(history: History, columns: Sequence[str]) -> DataFrame:
    """Compute ``live_rows``, ``<column>_count`` and ``<column>_sum`` at each table version.

    To avoid building snapshots, each change adds its new values and subtracts its old values.
    These deltas are aggregated to one row per commit, then accumulated as running totals.
    """
    metric_exprs = {"live_rows": lit(1)}
    for name in columns:
        metric_exprs |= partial_sums(name)
    signed_images_sql = "inline(array(struct(new AS image, 1 AS sign), struct(old AS image, -1 AS sign)))"
    deltas_df = (
        history.transitions()
        .selectExpr(VERSION, signed_images_sql)
        .filter("image IS NOT NULL")
        .select(VERSION, F.expr("tinyint(sign) AS _sign"), "image.*")
        .groupBy(VERSION)
        .agg(
            *(
                F.sum(expr * col("_sign")).alias(name)
                for name, expr in metric_exprs.items()
            )
        )
    )
    cumulative_window = Window.orderBy(VERSION)
    return (
        history.commits.join(deltas_df, VERSION, "left")
        .withColumns(
            {
                name: F.sum(zeroifnull(name)).over(cumulative_window)
                for name in metric_exprs
            }
        )
        .select(
            VERSION,
            COMMIT_TIME,
            "live_rows",
            *(f"{name}_count" for name in columns),
            *(finalize_sum(name).alias(f"{name}_sum") for name in columns),
        )
    )


def column_changes(history: History) -> DataFrame:
    """Return one row per column changed by an update, with old and new numeric or text values."""

    def column_diff_sql(name: str) -> str:
        is_numeric = isinstance(history.log.schema[name].dataType, NumericType)
        old = f"old.{identifier(name)}"
        new = f"new.{identifier(name)}"
        text_pair, number_pair = (
            (("NULL",) * 2, (old, new)) if is_numeric else ((old, new), ("NULL",) * 2)
        )
        return f"""struct(
            {literal(name)} AS col_name, {old} IS DISTINCT FROM {new} AS differs,
            string({text_pair[0]}) AS old_text, string({text_pair[1]}) AS new_text,
            double({number_pair[0]}) AS old_number, double({number_pair[1]}) AS new_number)"""

    column_diffs = F.expr(
        f"inline(array({', '.join(map(column_diff_sql, history.values))}))"
    )
    updates_df = history.transitions().filter("old <> new")
    diffs_df = updates_df.select(*history.keys, VERSION, COMMIT_TIME, column_diffs)
    return diffs_df.filter("differs").drop("differs")


def verify_rows(
    expected_df: DataFrame,
    actual_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Count matching, differing, missing and extra keys, always returning all four rows."""
    counts_sql = ", ".join(
        f"struct('{outcome}' AS outcome, count_if(change_kind = '{kind}') AS id_count)"
        for kind, outcome in _OUTCOME_BY_CHANGE_KIND.items()
    )
    comparison_df = compare_rows(expected_df, actual_df, key_cols, value_cols)
    return comparison_df.agg(F.expr(f"array({counts_sql}) AS counts")).selectExpr(
        "inline(counts)"
    )

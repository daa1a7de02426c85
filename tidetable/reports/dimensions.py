"""SCD Type 2 history and as-of joins from a source table's extract and flattened changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tidetable.functions.sql_text import identifier, quote_identifiers
from tidetable.operators.merge import keep_latest
from tidetable.operators.skew import (
    last_preceding,
    next_value,
    scan_in_order,
    sum_preceding,
)
from tidetable.scratch import materialize


def build_scd2_history(
    extract_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 table with one row per key and period of unchanged ``tracked_cols``.

    ``valid_from`` is null for a period that began with the extract, and ``valid_to`` is null for
    the current period. ``ended_by_delete`` distinguishes deletes from updates.
    """
    timeline_df = materialize(
        _build_timeline(extract_df, changes_df, key_col, tracked_cols)
    )
    transitions_df = (
        scan_in_order(
            timeline_df,
            [key_col],
            ["event_time"],
            before=last_preceding(struct("image")),
        )
        .filter("image IS DISTINCT FROM before.image")
        .drop("before")
    )
    periods_df = scan_in_order(
        materialize(transitions_df),
        [key_col],
        ["event_time"],
        earlier_periods=sum_preceding(expr("IF(image IS NULL, 0L, 1L)")),
        end=next_value(expr("struct(event_time, image IS NULL AS deleted)")),
    )
    return periods_df.filter("image IS NOT NULL").selectExpr(
        identifier(key_col),
        "earlier_periods + 1 AS period_no",
        "image.*",
        "event_time AS valid_from",
        "`end`.event_time AS valid_to",
        "`end`.deleted IS TRUE AS ended_by_delete",
    )


def join_as_of(
    facts_df: DataFrame,
    foreign_key: str,
    time_col: str,
    extract_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each fact to the dimension's ``value_cols`` as of the fact's timestamp.

    ``found_in`` gives their source: change, extract, deleted or none. Facts are unioned with the
    changes and forward-filled in time order, which avoids a many-to-many join.
    """
    fact_sql = f"struct({quote_identifiers(facts_df.columns)})"
    fact_events_df = facts_df.selectExpr(
        f"IF({identifier(time_col)} IS NULL, NULL, {identifier(foreign_key)}) AS {identifier(key_col)}",
        f"{identifier(time_col)} AS event_time",
        f"{fact_sql} AS fact",
        # This tiebreaker is null for dimension rows, so they sort before facts with the same time.
        f"xxhash64({fact_sql}) AS turn",
    )
    timeline_df = _build_timeline(
        extract_df, changes_df, key_col, value_cols
    ).selectExpr(
        identifier(key_col),
        "event_time",
        """struct(CASE WHEN image IS NULL THEN 'deleted' WHEN event_time IS NULL THEN 'extract'
                       ELSE 'change' END AS found_in, image) AS entry""",
    )
    combined_df = materialize(timeline_df).unionByName(
        fact_events_df, allowMissingColumns=True
    )
    return (
        scan_in_order(
            combined_df,
            [key_col],
            ["event_time", "turn"],
            found=last_preceding(col("entry")),
        )
        .filter("fact IS NOT NULL")
        .selectExpr(
            "fact.*", "coalesce(found.found_in, 'none') AS found_in", "found.image.*"
        )
    )


def _build_timeline(
    extract_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and event time, with its values in ``image`` (null for a delete).

    Extract rows have a null event time, so they sort first.
    """
    image_sql = f"struct({quote_identifiers(value_cols)})"
    events_df = changes_df.select(
        key_col,
        "event_time",
        "seq",
        expr(f"IF(operation = 'delete', NULL, {image_sql}) AS image"),
    )
    return (
        keep_latest(events_df, [key_col, "event_time"], ["seq"])
        .drop("seq")
        .unionByName(
            extract_df.select(key_col, expr(f"{image_sql} AS image")),
            allowMissingColumns=True,
        )
        .filter(col(key_col).isNotNull())
    )

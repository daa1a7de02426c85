"""Volume, latency and data quality reports for CDC streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidetable.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    parse_instant,
    utc_date,
)
from tidetable.operators.envelope import (
    CHANGE_KEY,
    OPERATIONS,
    SOURCE_TABLE,
    SourceTable,
    has_non_null_fields,
    parse_envelope,
    payload_digest,
)
from tidetable.operators.merge import CHANGE_ORDER
from tidetable.operators.skew import last_preceding, max_preceding, scan_in_order
from tidetable.scratch import materialize

# 2**16 HyperLogLog registers give a 0.4% standard error and use at most 64 KB per sketch.
SKETCH_BITS = 16
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def table_statistics(records_df: DataFrame) -> DataFrame:
    """Count events per source table and operation type, deduplicated by ``seq``."""
    operations_sql = ", ".join(f"'{operation}'" for operation in OPERATIONS)
    kind_sql = f"""CASE WHEN record_type = 'control' THEN 'control'
                    WHEN lower(operation) IN ({operations_sql}) THEN lower(operation)
                    ELSE 'unknown' END AS kind"""
    events_df = (
        parse_envelope(records_df, metadata=["record_type", "operation", *SOURCE_TABLE])
        .filter("NOT malformed")
        .selectExpr("seq", "arrival_ts", *SOURCE_TABLE, kind_sql)
        .distinct()
    )
    return events_df.groupBy(*SOURCE_TABLE).agg(
        *(
            expr(f"count_if(kind = '{kind}') AS {kind}s")
            for kind in (*OPERATIONS, "control", "unknown")
        ),
        F.max("arrival_ts").alias("last_arrival"),
    )


def summarize_late_changes(changes_df: DataFrame) -> DataFrame:
    """Summarize lag and out-of-order changes per source table and arrival date.

    Rows are deduplicated by ``seq``. A change is out of order if it follows a change with the
    same key and a later event time in the stream.
    """
    deduplicated_df = materialize(
        changes_df.select("seq", *CHANGE_KEY, "event_time", "arrival_ts").distinct()
    )
    lag = micros_between("event_time", "arrival_ts")
    return (
        scan_in_order(
            deduplicated_df,
            CHANGE_KEY,
            ["seq"],
            latest_so_far=max_preceding(col("event_time")),
        )
        .groupBy(*SOURCE_TABLE, utc_date("arrival_ts").alias("arrival_date"))
        .agg(
            count("*").alias("change_count"),
            expr("count_if(latest_so_far > event_time) AS out_of_order"),
            count_if(lag > to_micros(MINUTE)).alias("over_minute"),
            count_if(lag > to_micros(DAY)).alias("over_day"),
            count_if(lag < 0).alias("ahead"),
            F.max(lag).alias("max_lag_us"),
        )
    )


def detect_lost_changes(extract_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find invalid state transitions in one table's changes, which indicate missing events.

    Duplicate payloads count once. Extract rows are treated as loads that precede all changes.
    """
    events_df = (
        changes_df.groupBy("id", "event_time", "operation", payload_digest())
        .agg(F.min("seq").alias("seq"))
        .select("id", "event_time", "seq", "operation")
        .unionByName(
            extract_df.selectExpr("id", "'load' AS operation"), allowMissingColumns=True
        )
    )
    problem_sql = """CASE WHEN operation = 'insert' AND was_live THEN 'insert_of_live'
                      WHEN operation IN ('update', 'delete') AND was_live IS NOT TRUE
                      THEN concat(operation, '_of_absent') END AS problem"""
    was_live = last_preceding(expr("operation <> 'delete'"))
    return (
        scan_in_order(materialize(events_df), ["id"], CHANGE_ORDER, was_live=was_live)
        .selectExpr("seq", "id", "event_time", problem_sql)
        .filter("problem IS NOT NULL")
    )


def find_stale_rows(
    records_df: DataFrame,
    source: SourceTable,
    row_schema: StructType,
    order_by: Sequence[str],
) -> DataFrame:
    """Find ids where a naive upsert of complete rows differs from a replica of ``source``.

    ``problem`` is ``foreign`` (from another table), ``ghost`` (deleted), ``missing`` or ``stale``.
    The upsert and replica results are computed with a single parse and aggregation.
    """
    event_time = parse_instant(col("meta_timestamp"))
    operation = lower("operation")
    is_source_change = (
        (col("schema_name") == source.schema_name)
        & (col("table_name") == source.table_name)
        & operation.isin(*OPERATIONS)
        & event_time.isNotNull()
    )
    upsert_candidate = struct(*(col("row")[name] for name in order_by), "seq", "row")
    replica_candidate = struct(
        event_time, "seq", (operation == "delete").alias("deleted"), "row"
    )
    problem_sql = """CASE WHEN truth IS NULL THEN IF(target IS NULL, NULL, 'foreign')
                      WHEN truth.deleted THEN IF(target IS NULL, NULL, 'ghost')
                      WHEN target IS NULL THEN 'missing'
                      WHEN target.row <> truth.row THEN 'stale' END AS problem"""
    return (
        parse_envelope(
            records_df, row_schema, ["meta_timestamp", "operation", *SOURCE_TABLE]
        )
        .select(
            "row.id",
            when(has_non_null_fields(row_schema.names), upsert_candidate).alias(
                "target"
            ),
            when(is_source_change, replica_candidate).alias("truth"),
        )
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("target").alias("target"), F.max("truth").alias("truth"))
        .selectExpr(
            "id", problem_sql, "target.seq AS target_seq", "truth.seq AS truth_seq"
        )
        .filter("problem IS NOT NULL")
    )


def estimate_changed_keys(changes_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per source table and day; a null ``arrival_date`` marks the total.

    The total is computed by merging the daily HyperLogLog sketches, which avoids shuffling ids.
    """
    daily_sketches_df = changes_df.groupBy(
        *SOURCE_TABLE, utc_date("arrival_ts").alias("day")
    ).agg(count("*").alias("changes"), hll_sketch_agg("id", SKETCH_BITS).alias("ids"))
    return (
        daily_sketches_df.selectExpr("*", "explode(array(day, NULL)) AS arrival_date")
        .groupBy(*SOURCE_TABLE, "arrival_date")
        .agg(
            F.sum("changes").alias("change_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_keys"),
        )
    )


def lag_percentiles(
    changes_df: DataFrame, percentiles: Mapping[str, float]
) -> DataFrame:
    """Estimate lag percentiles in microseconds per shard and day, one column per named percentile.

    Each estimate is an observed lag value.
    """
    group_cols = ["shard_id", "arrival_date"]
    lags_df = changes_df.select(
        "shard_id",
        utc_date("arrival_ts").alias("arrival_date"),
        micros_between("event_time", "arrival_ts").alias("lag"),
    )
    estimates_df = materialize(
        lags_df.groupBy(*group_cols)
        .agg(
            count("*").alias("change_count"),
            percentile_approx(
                "lag", [*percentiles.values()], PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(percentiles)}
        )
        .drop("found")
    )
    # The sketch stores doubles, which lose precision for lags of centuries (e.g. a timestamp in
    # year 9999). Replace those estimates with the nearest observed lag.
    precision_loss_sql = " OR ".join(f"abs({name}) >= {2**53}" for name in percentiles)
    if estimates_df.filter(precision_loss_sql).isEmpty():
        return estimates_df
    nearest_lags = (
        expr(f"min(struct(abs(lag - {name}), lag)).lag AS {name}")
        for name in percentiles
    )
    imprecise_groups = lags_df.join(
        estimates_df.filter(precision_loss_sql), group_cols
    ).groupBy(*group_cols, "change_count")
    return estimates_df.filter(f"NOT ({precision_loss_sql})").unionByName(
        imprecise_groups.agg(*nearest_lags)
    )

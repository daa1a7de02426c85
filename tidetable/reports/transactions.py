"""Reports on source transactions, reconstructed by grouping changes by transaction ID.

Inputs are flattened change records, as produced by ``read_changes`` and ``flatten_envelope``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tidetable.operators.envelope import (
    CHANGE_KEY,
    SOURCE_TABLE,
    SourceTable,
    is_delete,
    payload_digest,
)
from tidetable.operators.graph import connected_components
from tidetable.operators.merge import apply_changes, has_non_null_key
from tidetable.operators.skew import find_hot_keys, salted_join
from tidetable.scratch import materialize, scratch_path, temporary_path

TRANSACTION_ID = "transaction_id"


def transaction_summary(changes: DataFrame) -> DataFrame:
    """Return the counts, event time range and delivery time of each transaction.

    Duplicate changes are counted once, using their earliest arrival time.
    """
    distinct_changes = _deduplicate_changes(_filter_transactional(changes))
    # collect_set is bounded by the number of source tables, not by the transaction's row count.
    return distinct_changes.groupBy(TRANSACTION_ID).agg(
        count("*").alias("change_count"),
        count_if(is_delete()).alias("delete_count"),
        size(collect_set(struct(*SOURCE_TABLE))).cast("long").alias("table_count"),
        count_if(col("_first_of_key") & has_non_null_key(CHANGE_KEY)).alias(
            "key_count"
        ),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max("arrival_ts").alias("delivered_at"),
    )


def consistent_snapshot(
    extract: DataFrame, changes: DataFrame, source: SourceTable, cutoff: datetime
) -> DataFrame:
    """Return a table snapshot as of ``cutoff``, excluding partially delivered transactions.

    ``changes`` must cover all source tables, since a transaction may span several.
    """
    has_arrived = col("arrival_ts") < cutoff
    applies = (
        has_arrived
        & (col("schema_name") == source[0])
        & (col("table_name") == source[1])
    )
    change = struct(*extract.columns, "operation", "event_time")
    flagged_changes = materialize(
        changes.select(
            TRANSACTION_ID,
            "seq",
            payload_digest().alias("digest"),
            has_arrived.alias("arrived"),
            when(applies, change).alias("change"),
        )
    )
    incomplete_ids = (
        _filter_transactional(flagged_changes)
        .groupBy(TRANSACTION_ID, "digest")
        .agg(F.max("arrived").alias("arrived"))
        .filter("NOT arrived")
        .select(TRANSACTION_ID)
        .distinct()
    )
    candidates = flagged_changes.filter("change IS NOT NULL")
    complete_df = salted_join(
        candidates, incomplete_ids, [TRANSACTION_ID], "left_anti", ["seq"]
    )
    return apply_changes(extract, complete_df.select("change.*", "seq"), ["id"])


def find_replay_groups(changes: DataFrame) -> DataFrame:
    """Assign transactions to groups that share no keys and can be replayed independently.

    ``group_id`` is the group's minimum transaction ID. To avoid generating transaction pairs, each
    key is represented by its *anchor*, the minimum ID of the transactions that changed it. Only
    transactions with multiple anchors add edges, which keeps the connected components graph small.
    """
    with temporary_path(changes.sparkSession, "groups") as tmp_dir:
        txn_keys = materialize(
            _filter_transactional(changes)
            .select(TRANSACTION_ID, *CHANGE_KEY)
            .distinct(),
            tmp_dir,
        )
        anchors = txn_keys.groupBy(*CHANGE_KEY).agg(
            F.min(TRANSACTION_ID).alias("anchor")
        )
        anchored = salted_join(txn_keys, anchors, CHANGE_KEY, "inner", [TRANSACTION_ID])
        anchored = materialize(anchored.select(TRANSACTION_ID, "anchor"), tmp_dir)

        nodes = anchored.groupBy(TRANSACTION_ID).agg(
            F.min("anchor").alias("node"), expr("min(anchor) < max(anchor) AS is_link")
        )
        nodes = materialize(nodes, tmp_dir)
        edges = salted_join(
            anchored, nodes.filter("is_link"), [TRANSACTION_ID], "inner", ["anchor"]
        )
        components = connected_components(
            edges.selectExpr("node AS a", "anchor AS b"), tmp_dir
        )
        members = materialize(
            salted_join(
                nodes, components, ["node"], "left", [TRANSACTION_ID]
            ).selectExpr(TRANSACTION_ID, "coalesce(component, node) AS component")
        )
    groups = members.groupBy("component").agg(
        F.min(TRANSACTION_ID).alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], "inner", [TRANSACTION_ID]).drop(
        "component"
    )


def rollback_impact(changes: DataFrame, suspect: Column) -> DataFrame:
    """Return transactions with a ``suspect`` change and all their dependents, with their ``depth``.

    A transaction depends on another if it changed one of the same keys strictly later. The
    breadth-first search avoids generating transaction pairs: it takes the frontier's earliest event
    time per key, and transactions with a later change to that key form the next frontier.
    Only keys changed by multiple transactions are considered, and each level carries forward only
    the rows of unvisited transactions, so the input shrinks with every iteration.
    """
    spark = changes.sparkSession
    visited_path = scratch_path(spark, "impact")

    def write_frontier(df: DataFrame, depth: int) -> DataFrame:
        df.select(TRANSACTION_ID).distinct().write.parquet(
            path := f"{visited_path}/depth={depth}"
        )
        return spark.read.schema(f"{TRANSACTION_ID} bigint").parquet(path)

    with temporary_path(spark, "impact") as tmp_dir:
        time_ranges = (
            _filter_transactional(changes)
            .groupBy(TRANSACTION_ID, *CHANGE_KEY)
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.max(suspect).alias("suspect"),
            )
        )
        txn_keys = materialize(time_ranges, tmp_dir)
        large_txns = materialize(
            find_hot_keys(txn_keys, [TRANSACTION_ID], CHANGE_KEY), tmp_dir
        )
        hot_keys = materialize(
            find_hot_keys(txn_keys, CHANGE_KEY, [TRANSACTION_ID]), tmp_dir
        )

        shared = txn_keys.groupBy(*CHANGE_KEY).count().filter("count > 1")
        pending = salted_join(
            txn_keys, shared, CHANGE_KEY, "left_semi", [TRANSACTION_ID], hot_keys
        )
        depth, frontier = 0, write_frontier(txn_keys.filter("suspect"), 0)
        while not frontier.isEmpty():
            flags = frontier.withColumn("side", lit("reached"))
            flagged = salted_join(
                pending, flags, [TRANSACTION_ID], "left", CHANGE_KEY, large_txns
            )
            flagged.write.partitionBy("side").parquet(
                path := f"{tmp_dir}/level-{depth}"
            )
            level_df = spark.read.schema(flagged.schema).parquet(path)
            pending = level_df.filter("side IS NULL").drop("side")
            impacted = (
                level_df.filter("side = 'reached'")
                .groupBy(*CHANGE_KEY)
                .agg(F.min("first_time").alias("since"))
            )
            joined = salted_join(
                pending, impacted, CHANGE_KEY, "inner", [TRANSACTION_ID], hot_keys
            )
            depth += 1
            frontier = write_frontier(joined.filter("last_time > since"), depth)
    return spark.read.schema(f"{TRANSACTION_ID} bigint, depth int").parquet(
        visited_path
    )


def _filter_transactional(changes: DataFrame) -> DataFrame:
    return changes.filter(col(TRANSACTION_ID).isNotNull())


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the earliest arrival of each.

    ``_first_of_key`` flags one row per transaction and key, so deduplication and key counting share
    one shuffle. Partitioning by both transaction and key avoids skew from large transactions and
    hot keys.
    """
    dedup_columns = ("operation", "event_time", "_digest")
    window = Window.partitionBy(TRANSACTION_ID, *CHANGE_KEY).orderBy(
        *dedup_columns, asc_nulls_last("arrival_ts")
    )
    is_first = row_number().over(window) == 1
    matches_previous = (
        lag(name).over(window).eqNullSafe(col(name)) for name in dedup_columns
    )
    return (
        changes.withColumn("_digest", payload_digest())
        .withColumns(
            {"_first_of_key": is_first, "_as_before": reduce(and_, matches_previous)}
        )
        .filter("_first_of_key OR NOT _as_before")
    )

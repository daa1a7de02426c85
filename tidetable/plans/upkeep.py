"""Table maintenance: compaction, file sizing, clustering, retention, cleanup and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    octet_length,
    row_number,
    struct,
)

from tidetable.functions.times import utc_date
from tidetable.operators.history import LATEST
from tidetable.operators.merge import VERSION
from tidetable.plans.dataset import MEMBER_VALUES, Dataset, output, copy_member_table
from tidetable.plans.sql_terms import COMMITTED_LOG, version_as_of, member_snapshot
from tidetable.reports.commits import write_statuses
from tidetable.scratch import scratch_path
from tidetable.sinks.partitioned import repartition_by_value
from tidetable.sources.files import estimate_task_count
from tidetable.table import KeyedTable, TableSpec, upkeep

COMPACTION_DAYS = ("2025-03-04", "2025-03-12")
RETENTION_DAY = "2025-03-08"
ROWS_PER_FILE = 10_000
CLUSTER_BY = ("pincode", "age")

_LOG_COLUMNS = ("id", "version_no", "op", *MEMBER_VALUES)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changes between the two ``COMPACTION_DAYS`` and return base and pending rows."""
    members = Dataset(spark, data_dir).members()
    old_base_version, new_base_version = members.closing_versions(*COMPACTION_DAYS)
    table = copy_member_table(members, old_base_version)
    upkeep.compact(table, up_to=new_base_version)
    snapshot = table.snapshot()
    layers_df = (snapshot.base().withColumn("layer", lit("base"))).union(
        snapshot.pending().withColumn("layer", lit("pending"))
    )
    return output(layers_df, "id", "version_no", "layer", "op", *MEMBER_VALUES)


COMPACT_CHANGES_SQL = f"""
SELECT id, version_no, 'base' AS layer, op, name, age, salary, pincode
FROM {member_snapshot(version_as_of("20250312"))}
UNION ALL
SELECT id, version_no, 'pending', op, name, age, salary, pincode
FROM {COMMITTED_LOG} WHERE version_no > {version_as_of("20250312")}"""


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire history before the end-of-day version of ``RETENTION_DAY`` and return the rest."""
    members = Dataset(spark, data_dir).members()
    table = copy_member_table(members)
    upkeep.expire_history(table, *members.closing_versions(RETENTION_DAY))
    return output(table.history().log, *_LOG_COLUMNS)


EXPIRE_HISTORY_SQL = f"""
SELECT * EXCLUDE (commit_time) FROM {member_snapshot(version_as_of("20250308"))}
UNION ALL
SELECT * EXCLUDE (commit_time) FROM {COMMITTED_LOG} WHERE version_no > {version_as_of("20250308")}"""


def clean_failed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up failed writes and report each write's status and row counts before and after."""
    members = Dataset(spark, data_dir).members()
    table = copy_member_table(members)
    upkeep.clean(table)
    remaining_counts_df = (
        upkeep.read_all_stored_rows(table)
        .groupBy(VERSION)
        .agg(count("*").alias("rows_after"))
    )
    report_df = write_statuses(members).withColumnRenamed("row_count", "rows_before")
    report_df = report_df.join(remaining_counts_df, VERSION, "left").fillna(
        0, ["rows_after"]
    )
    return output(report_df, "version_no", "write_status", "rows_before", "rows_after")


CLEAN_FAILED_WRITES_SQL = """
SELECT version_no,
    CASE WHEN commit_time IS NOT NULL THEN 'committed'
         WHEN version_no < max(c.version_no) OVER () THEN 'failed'
         ELSE 'running' END AS write_status,
    coalesce(row_count, 0) AS rows_before, if(write_status = 'failed', 0, rows_before) AS rows_after
FROM (SELECT version_no, count(*) AS row_count FROM member_log GROUP BY ALL)
FULL JOIN member_commits AS c USING (version_no)"""


def erase_keys_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the delete batch's ids from the table's files and return all remaining rows."""
    dataset = Dataset(spark, data_dir)
    table = copy_member_table(dataset.members())
    upkeep.erase_keys(table, dataset.table("staff_deletes"))
    return output(upkeep.read_all_stored_rows(table), *_LOG_COLUMNS)


ERASE_KEYS_FROM_HISTORY_SQL = (
    "SELECT * FROM member_log ANTI JOIN staff_deletes USING (id)"
)


def resize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream by shard, resize files to ``ROWS_PER_FILE`` and return daily file stats."""
    records_df = Dataset(spark, data_dir).table("stream_records")
    spec = TableSpec(partition_by=("arrival_date",))
    table = KeyedTable.create(spark, scratch_path(spark, "landed"), spec)
    repartitioned_df = repartition_by_value(
        records_df, "shard_id", spread_by="seq", tasks=estimate_task_count(records_df)
    )
    table.bulk_insert(
        repartitioned_df.withColumn("arrival_date", utc_date("arrival_ts"))
    )
    upkeep.resize_files(table, ROWS_PER_FILE)

    base_df = table.snapshot().base_scan()
    record_stats_df = base_df.groupBy("arrival_date").agg(
        count("*").alias("row_count"),
        count_distinct("seq").alias("seq_count"),
        F.sum(octet_length("data")).alias("payload_bytes"),
    )
    rows_per_file_df = base_df.groupBy("arrival_date", "_metadata.file_path").count()
    file_stats_df = rows_per_file_df.groupBy("arrival_date").agg(
        count("*").alias("file_count"), F.max("count").alias("largest_file_rows")
    )
    return record_stats_df.join(file_stats_df, "arrival_date")


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current members by ``CLUSTER_BY`` and return each row with its file number."""
    table = copy_member_table(Dataset(spark, data_dir).members(), LATEST)
    upkeep.cluster(table, CLUSTER_BY)
    base_df = (
        table.snapshot().base_scan().select("id", *MEMBER_VALUES, "_metadata.file_path")
    )
    file_numbers_df = (
        base_df.groupBy("file_path")
        .agg(F.min(struct(*CLUSTER_BY, "id")).alias("first_row"))
        .withColumn("file_no", row_number().over(Window.orderBy("first_row")) - 1)
    )
    return base_df.join(file_numbers_df, "file_path").select(
        "id", *MEMBER_VALUES, "file_no"
    )

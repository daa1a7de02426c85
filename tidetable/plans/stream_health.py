"""Stream health reports: volume, capacity, lateness and lost or misapplied changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.plans.dataset import PERSON, PERSON_ROW, Dataset
from tidetable.plans.sql_terms import (
    CHANGES,
    ENVELOPES_CTE,
    RECORDS_CTE,
    latest_changes,
)
from tidetable.reports import delivery, shards

NUM_CONSUMERS = 3


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, inserts, updates, deletes and other events per source table."""
    return delivery.table_statistics(Dataset(spark, data_dir).records())


TABLE_STATISTICS_SQL = f"""WITH {ENVELOPES_CTE},
kinds AS (
    SELECT DISTINCT seq, arrival_ts, schema_name, table_name, record_type = 'control' AS control,
        if(record_type = 'control', NULL, lower(operation)) AS kind
    FROM envelopes WHERE NOT malformed)
SELECT schema_name, table_name, count(*) FILTER (kind = 'load') AS loads,
    count(*) FILTER (kind = 'insert') AS inserts, count(*) FILTER (kind = 'update') AS updates,
    count(*) FILTER (kind = 'delete') AS deletes, count(*) FILTER (control) AS controls,
    count(*) - loads - inserts - updates - deletes - controls AS unknowns,
    max(arrival_ts) AS last_arrival
FROM kinds GROUP BY schema_name, table_name"""


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per shard and minute; flag peaks above the per-second write limit."""
    return shards.compute_throughput(Dataset(spark, data_dir).table("stream_records"))


SHARD_THROUGHPUT_SQL = f"""WITH {RECORDS_CTE}
SELECT shard_id, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS record_count,
    sum(octet_length(data))::BIGINT AS payload_bytes,
    max(second_bytes)::BIGINT AS peak_second_bytes,
    max(second_bytes) > 1000000 AS over_capacity
FROM (SELECT *, sum(octet_length(data)) OVER (
          PARTITION BY shard_id, date_trunc('second', arrival_ts)) AS second_bytes FROM records)
GROUP BY 1, 2"""


def shard_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak shard requirement for three consumers and hottest partition key."""
    return shards.estimate_required_shards(
        Dataset(spark, data_dir).table("stream_records"), NUM_CONSUMERS
    )


SHARD_SIZING_SQL = f"""WITH {RECORDS_CTE},
sized AS (
    SELECT arrival_ts::DATE AS arrival_date, partition_key, octet_length(data) AS size,
        sum(size) OVER (PARTITION BY date_trunc('second', arrival_ts)) AS second_bytes,
        sum(size) OVER (PARTITION BY arrival_date, partition_key) AS key_bytes
    FROM records)
SELECT arrival_date, sum(size)::BIGINT AS payload_bytes,
    max(second_bytes)::BIGINT AS peak_second_bytes,
    greatest(1, ceil(peak_second_bytes / 1e6), ceil(3 * peak_second_bytes / 2e6))::BIGINT
        AS shards_needed,
    first(partition_key ORDER BY key_bytes DESC, partition_key) AS top_key,
    max(key_bytes)::BIGINT AS top_key_bytes
FROM sized GROUP BY arrival_date"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order changes by source table and arrival date."""
    return delivery.summarize_late_changes(Dataset(spark, data_dir).changes())


LATE_CHANGE_REPORT_SQL = f"""WITH {CHANGES},
ordered AS (
    SELECT *, max(event_time) OVER (PARTITION BY schema_name, table_name, id ORDER BY seq) AS latest
    FROM (SELECT DISTINCT seq, schema_name, table_name, id, event_time, arrival_ts, lag_us
          FROM changes))
SELECT schema_name, table_name, arrival_ts::DATE AS arrival_date, count(*) AS change_count,
    count(*) FILTER (latest > event_time) AS out_of_order,
    count(*) FILTER (lag_us > 60e6) AS over_minute, count(*) FILTER (lag_us > 86400e6) AS over_day,
    count(*) FILTER (lag_us < 0) AS ahead, max(lag_us) AS max_lag_us
FROM ordered GROUP BY ALL"""


def lost_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid state transitions in person changes, which indicate lost events."""
    data = Dataset(spark, data_dir)
    return delivery.detect_lost_changes(
        data.table("person_source"), data.changes(source=PERSON)
    )


LOST_CHANGE_CHECK_SQL = f"""WITH {CHANGES},
originals AS (
    SELECT min(seq) AS seq, id, event_time, operation FROM person_changes
    GROUP BY data, id, event_time, operation),
followed AS (
    SELECT *, coalesce(lag(operation) OVER (PARTITION BY id ORDER BY event_time, seq) <> 'delete',
        id IN (SELECT id FROM person_source)) AS was_live
    FROM originals)
SELECT seq, id, event_time, operation || if(was_live, '_of_live', '_of_absent') AS problem
FROM followed WHERE operation <> 'load' AND was_live = (operation = 'insert')"""


def stale_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person rows a naive upsert gets wrong by ignoring deletes, nulls and source tables."""
    records_df = Dataset(spark, data_dir).records()
    return delivery.find_stale_rows(
        records_df, PERSON, PERSON_ROW, order_by=["time_stamp"]
    )


STALE_ROW_AUDIT_SQL = f"""WITH {CHANGES}
SELECT id,
    CASE WHEN truth.seq IS NULL THEN 'foreign'
         WHEN truth.operation = 'delete' THEN if(target.seq IS NULL, NULL, 'ghost')
         WHEN target.seq IS NULL THEN 'missing'
         WHEN (target.name, target.gender, target.time_stamp)
             IS DISTINCT FROM (truth.name, truth.gender, truth.time_stamp) THEN 'stale'
    END AS problem,
    target.seq AS target_seq, truth.seq AS truth_seq
FROM upserted AS target FULL JOIN {latest_changes("person_changes")} AS truth USING (id)
WHERE problem IS NOT NULL"""

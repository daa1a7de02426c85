"""Batch queries that parse, filter and resolve the CDC stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tidetable.functions.times import utc, utc_date
from tidetable.operators import envelope, selection
from tidetable.operators.envelope import CHANGE_KEY, METADATA, SOURCE_TABLE
from tidetable.operators.merge import resolve_changes
from tidetable.operators.selection import Selection, TablePattern
from tidetable.plans.dataset import PERSON_ROW, Dataset
from tidetable.plans.sql_terms import (
    CHANGES,
    ENVELOPES_CTE,
    RECORDS_CTE,
    csv_fields,
    latest_changes,
)
from tidetable.reports.drift import profile_payload_fields
from tidetable.scratch import materialize, scratch_path
from tidetable.sinks.partitioned import overwrite_partitions

CSV_PRODUCER_PREFIX = "csv:"
CSV_LINE = StructType([StructField("operation", StringType()), *PERSON_ROW])
REPLICATED_TABLES = Selection(
    include=[TablePattern("public", "%"), TablePattern("", "person")],
    exclude=[TablePattern("", "tmp%"), TablePattern("public", "attachment")],
)
FIRST_WRITE_AT = utc(2025, 3, 8)
RELOAD_FROM = date(2025, 3, 7)


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into flat row and metadata columns, flagging malformed records."""
    envelopes_df = envelope.parse_envelope(
        Dataset(spark, data_dir).records(), PERSON_ROW
    )
    return envelopes_df.select("seq", "malformed", "row.*", *METADATA)


PARSE_ENVELOPE_SQL = f"""WITH {ENVELOPES_CTE}
SELECT seq, malformed, id, name, gender, time_stamp, meta_timestamp, record_type, operation,
    partition_key_type, schema_name, table_name, transaction_id
FROM envelopes"""


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass upsert validation by having no null row fields."""
    return envelope.parse_complete_rows(Dataset(spark, data_dir).records(), PERSON_ROW)


REQUIRE_FIELDS_SQL = f"""WITH {ENVELOPES_CTE}
SELECT seq, id, name, gender, time_stamp, operation FROM complete"""


def parse_csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from the legacy producer, which sends a CSV line instead of an envelope."""
    records_df = Dataset(spark, data_dir).table("stream_records")
    csv_df = records_df.filter(col("partition_key").startswith(CSV_PRODUCER_PREFIX))
    return envelope.parse_csv_payloads(csv_df, CSV_LINE).select(
        "seq", "bad_line", *CSV_LINE.names
    )


PARSE_CSV_PAYLOADS_SQL = f"""WITH {RECORDS_CTE},
split AS (
    SELECT seq, {csv_fields("record")} AS fields FROM records WHERE partition_key LIKE 'csv:%'),
checked AS (
    SELECT seq, CASE WHEN len(fields) = 5 AND (fields[2] IS NULL
        OR regexp_full_match(fields[2], '-?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)
        THEN fields END AS good
    FROM split)
SELECT seq, good IS NULL AS bad_line, good[1] AS operation, good[2]::BIGINT AS id,
    good[3] AS name, good[4] AS gender, good[5] AS time_stamp
FROM checked"""


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the source tables that match the replication rules."""
    metadata_columns = [*SOURCE_TABLE, "operation"]
    events_df = envelope.parse_envelope(
        Dataset(spark, data_dir).records(), metadata=metadata_columns
    )
    return selection.select_tables(events_df, REPLICATED_TABLES).select(
        "seq", *metadata_columns, "row.id"
    )


SELECT_TABLES_SQL = f"""WITH {ENVELOPES_CTE}
SELECT seq, schema_name, table_name, operation, id FROM envelopes
WHERE (schema_name = 'public' OR table_name = 'person') AND table_name NOT LIKE 'tmp%'
    AND (schema_name = 'public' AND table_name = 'attachment') IS NOT TRUE"""


def apply_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the CDC backlog to the latest row per key, or a tombstone for deleted keys."""
    changes_df = Dataset(spark, data_dir).changes(PERSON_ROW)
    resolved_df = resolve_changes(
        changes_df, CHANGE_KEY, ["name", "gender", "time_stamp"]
    )
    return resolved_df.withColumnRenamed("event_time", "changed_at")


APPLY_CDC_SQL = f"""WITH {CHANGES}
SELECT schema_name, table_name, id, operation = 'delete' AS deleted,
    if(deleted, NULL, name) AS name, if(deleted, NULL, gender) AS gender,
    if(deleted, NULL, time_stamp) AS time_stamp, event_time AS changed_at, seq
FROM {latest_changes("changes", "schema_name, table_name, id")}"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields per source table, including those missing from the declared schema."""
    return profile_payload_fields(Dataset(spark, data_dir).records(), PERSON_ROW.names)


PAYLOAD_SCHEMA_DRIFT_SQL = f"""WITH {ENVELOPES_CTE},
with_rows AS (
    SELECT DISTINCT seq, arrival_ts, schema_name, table_name, doc -> '$.data' AS members
    FROM envelopes WHERE json_type(doc, '$.data') = 'OBJECT')
SELECT schema_name, table_name, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS json_kind,
    count(*) AS event_count, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
    field.key IN ('id', 'name', 'gender', 'time_stamp') AS declared
FROM with_rows, LATERAL json_each(members) AS field
GROUP BY ALL"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changes partitioned by event date, overwrite recent partitions and read the result."""
    changes_df = (
        Dataset(spark, data_dir)
        .changes()
        .withColumn("event_date", utc_date("event_time"))
    )
    columns = ["seq", "event_date", *CHANGE_KEY, "operation"]
    changes_df = materialize(changes_df.select(*columns, "arrival_ts").distinct())
    path = scratch_path(spark, "changes")
    for predicate in (
        col("arrival_ts") < FIRST_WRITE_AT,
        col("event_date") >= RELOAD_FROM,
    ):
        overwrite_partitions(
            changes_df.filter(predicate).select(*columns), path, ["event_date"]
        )
    return (
        spark.read.schema(changes_df.select(*columns).schema)
        .parquet(path)
        .select(*columns)
    )


PARTITIONED_WRITE_SQL = f"""WITH {CHANGES}
SELECT DISTINCT seq, event_time::DATE AS event_date, schema_name, table_name, id, operation
FROM changes WHERE arrival_ts < TIMESTAMP '2025-03-08' OR event_time >= TIMESTAMP '2025-03-07'"""

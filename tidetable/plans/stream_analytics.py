"""Continuous queries over the change stream: windows, sessions, filters and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from tidetable.functions.times import HOUR, MINUTE
from tidetable.operators.envelope import SOURCE_TABLE, is_delete, read_changes
from tidetable.plans.dataset import EMPLOYEE_ROW, EMPLOYEES, LOGIN_ROW, LOGINS, Dataset
from tidetable.plans.sql_terms import CHANGES
from tidetable.scratch import scratch_path
from tidetable.streaming.consumer import Consumer
from tidetable.streaming.continuous import enrich, query_changes
from tidetable.streaming.event_time import (
    read_sessions,
    start_dedup,
    start_sessionization,
    start_window_aggregation,
)
from tidetable.table import KeyedTable

MASS_DELETE_CONDITION = "delete_count >= 5 AND 2 * delete_count > change_count"
SESSION_GAP = 10 * MINUTE
MIN_SALARY = 90_000
HIGH_SALARY_FILTER = """
    SELECT seq, id, name, salary, operation, event_time FROM employee_changes
    WHERE operation <> 'delete' AND salary >= :min_salary"""


def tumbling_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by source table and operation in hourly tumbling event-time windows."""
    path = scratch_path(spark, "hourly-counts")
    group_by = [*SOURCE_TABLE, "operation"]
    aggregations = {"change_count": count("*")}
    Dataset(spark, data_dir).run_stream(
        lambda consumer: start_window_aggregation(
            consumer, path, group_by, aggregations, HOUR
        )
    )
    return _read_table(spark, path)


TUMBLING_CHANGE_COUNTS_SQL = f"""WITH {CHANGES}
SELECT date_trunc('hour', event_time) AS window_start, schema_name, table_name, operation,
    count(*) AS change_count
FROM timely GROUP BY ALL"""


def sliding_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per table in one-hour windows sliding by 15 minutes, and flag mass deletes."""
    path = scratch_path(spark, "sliding-counts")
    aggregations = {"change_count": count("*"), "delete_count": count_if(is_delete())}
    Dataset(spark, data_dir).run_stream(
        lambda consumer: start_window_aggregation(
            consumer, path, SOURCE_TABLE, aggregations, HOUR, HOUR / 4
        )
    )
    return _read_table(spark, path).withColumn("alert", expr(MASS_DELETE_CONDITION))


SLIDING_CHANGE_COUNTS_SQL = f"""WITH {CHANGES}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    schema_name, table_name, count(*) AS change_count,
    count(*) FILTER (operation = 'delete') AS delete_count,
    delete_count >= 5 AND delete_count > change_count / 2 AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM timely)
GROUP BY 1, 2, 3"""


def stream_change_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize changes per record, ending a session after a gap of more than ten minutes."""
    path = scratch_path(spark, "sessions")
    stopped_consumer = Dataset(spark, data_dir).run_stream(
        lambda consumer: start_sessionization(consumer, path, SESSION_GAP)
    )
    return read_sessions(stopped_consumer, path, SESSION_GAP)


STREAM_CHANGE_SESSIONS_SQL = f"""WITH {CHANGES},
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY schema_name, table_name, id ORDER BY event_time) AS pause
    FROM timely),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (
        PARTITION BY schema_name, table_name, id ORDER BY event_time) AS session_no
    FROM pauses)
SELECT schema_name, table_name, id, min(event_time) AS session_start,
    max(event_time) AS session_end, count(*) AS change_count
FROM numbered GROUP BY schema_name, table_name, id, session_no"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes redelivered by producers or readers."""
    path = scratch_path(spark, "distinct-changes")
    Dataset(spark, data_dir).run_stream(lambda consumer: start_dedup(consumer, path))
    return _read_table(spark, path)


STREAM_DEDUP_SQL = f"""WITH {CHANGES}
SELECT DISTINCT sha256(data) AS payload_hash, schema_name, table_name, id, operation, event_time
FROM timely"""


def sql_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming SQL filter for high salaries and return all emitted rows."""
    consumer = Dataset(spark, data_dir).consumer()
    high_salary_df = query_changes(
        consumer.records(),
        EMPLOYEE_ROW,
        HIGH_SALARY_FILTER,
        {"min_salary": MIN_SALARY},
        view="employee_changes",
        source=EMPLOYEES,
    )
    return _read_stream_output(consumer, high_salary_df)


SQL_OVER_STREAM_SQL = f"""WITH {CHANGES}
SELECT seq, id, name, salary, operation, event_time FROM changes
WHERE schema_name = 'public' AND table_name = 'employees' AND operation <> 'delete'
    AND salary >= 90000"""


def stream_enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the login stream with name and gender from the person extract."""
    data = Dataset(spark, data_dir)
    consumer = data.consumer()
    logins_df = (
        read_changes(consumer.records(), LOGIN_ROW, LOGINS)
        .filter("operation = 'insert'")
        .selectExpr(
            "seq", "row.id AS login_id", "row.person_id", "row.succeeded", "event_time"
        )
    )
    enriched_df = enrich(logins_df, "person_id", data.table("person_source"), "id")
    return _read_stream_output(
        consumer, enriched_df.select(*logins_df.columns, "known", "name", "gender")
    )


STREAM_ENRICH_LOOKUP_SQL = f"""WITH {CHANGES}
SELECT seq, changes.id AS login_id, person_id, succeeded, event_time,
    person.id IS NOT NULL AS known, person.name, person.gender
FROM changes LEFT JOIN person_source AS person ON person.id = changes.person_id
WHERE schema_name = 'audit' AND table_name = 'login_log' AND operation = 'insert'"""


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    table = KeyedTable(spark, path)
    return table.read().select(*table.schema.names)


def _read_stream_output(consumer: Consumer, stream_df: DataFrame) -> DataFrame:
    path = scratch_path(consumer.spark, "emitted")
    consumer.append_files(stream_df, path).awaitTermination()
    return consumer.spark.read.schema(stream_df.schema).parquet(path)

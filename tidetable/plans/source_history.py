"""Source database history: point-in-time queries and transaction analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidetable.functions.times import HOUR, utc
from tidetable.operators.envelope import is_delete
from tidetable.plans.dataset import PERSON, PERSON_ROW, Dataset
from tidetable.plans.sql_terms import CHANGES, person_snapshot
from tidetable.reports import dimensions, transactions
from tidetable.scratch import scratch_path
from tidetable.table import KeyedTable, TableSpec

TRACKED_COLUMNS = ("name", "gender")
SNAPSHOT_CUTOFF = utc(2025, 3, 5, 3, 10)
INCIDENT_START = utc(2025, 3, 11, 14)
INCIDENT_END = INCIDENT_START + HOUR

_TIMELINE_CTE = """timeline AS (
    SELECT id, event_time, operation = 'delete' AS deleted, name, gender FROM person_changes
    QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY seq DESC) = 1)"""


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an SCD Type 2 dimension with one row per person and validity period."""
    data = Dataset(spark, data_dir)
    extract_df = data.table("person_source")
    changes_df = data.changes(PERSON_ROW, PERSON)
    spec = TableSpec(keys=("id", "period_no"))
    table = KeyedTable.create(spark, scratch_path(spark, "person-history"), spec)
    table.bulk_insert(
        dimensions.build_scd2_history(extract_df, changes_df, "id", TRACKED_COLUMNS)
    )
    return table.read().select(*table.schema.names)


PERSON_HISTORY_SQL = f"""WITH {CHANGES}, {_TIMELINE_CTE},
entries AS (
    SELECT id, event_time, if(deleted, NULL, struct_pack(name, gender)) AS image FROM timeline
    UNION ALL SELECT id, NULL, struct_pack(name, gender) FROM person_source),
turns AS (
    SELECT * FROM entries
    QUALIFY image IS DISTINCT FROM
        lag(image) OVER (PARTITION BY id ORDER BY event_time NULLS FIRST))
SELECT id, count(image) OVER in_time AS period_no, image.name, image.gender,
    event_time AS valid_from, lead(event_time) OVER in_time AS valid_to,
    coalesce(lead(image IS NULL) OVER in_time, false) AS ended_by_delete
FROM turns WINDOW in_time AS (PARTITION BY id ORDER BY event_time NULLS FIRST)
QUALIFY image IS NOT NULL"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each form to its submitter's attributes as of the submission time."""
    data = Dataset(spark, data_dir)
    forms_df = data.table("survey_forms").select("form_id", "person_id", "submitted_at")
    extract_df = data.table("person_source")
    changes_df = data.changes(PERSON_ROW, PERSON)
    joined_df = dimensions.join_as_of(
        forms_df,
        "person_id",
        "submitted_at",
        extract_df,
        changes_df,
        "id",
        TRACKED_COLUMNS,
    )
    return joined_df.drop("submitted_at")


POINT_IN_TIME_JOIN_SQL = f"""WITH {CHANGES}, {_TIMELINE_CTE}
SELECT form_id, person_id,
    CASE WHEN t.deleted THEN 'deleted' WHEN NOT t.deleted THEN 'change'
         WHEN p.id IS NOT NULL AND submitted_at IS NOT NULL THEN 'extract'
         ELSE 'none' END AS found_in,
    CASE found_in WHEN 'change' THEN t.name WHEN 'extract' THEN p.name END AS name,
    CASE found_in WHEN 'change' THEN t.gender WHEN 'extract' THEN p.gender END AS gender
FROM survey_forms
ASOF LEFT JOIN timeline AS t
    ON t.id = person_id AND make_timestamp(epoch_us(submitted_at)) >= t.event_time
LEFT JOIN person_source AS p ON p.id = person_id"""


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's size, time span and delivery time to find large or slow ones."""
    return transactions.transaction_summary(Dataset(spark, data_dir).changes())


TRANSACTION_SUMMARY_SQL = f"""WITH {CHANGES}
SELECT transaction_id, count(*) AS change_count,
    count(*) FILTER (operation = 'delete') AS delete_count,
    count(DISTINCT (schema_name, table_name)) AS table_count,
    count(DISTINCT (schema_name, table_name, id)) AS key_count,
    min(event_time) AS first_event, max(event_time) AS last_event, max(arrival_ts) AS delivered_at
FROM (SELECT * FROM transacted
      QUALIFY row_number() OVER (PARTITION BY data ORDER BY arrival_ts) = 1)
GROUP BY transaction_id"""


def transaction_consistent_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person table as known at ``SNAPSHOT_CUTOFF``, excluding partial transactions."""
    data = Dataset(spark, data_dir)
    extract_df = data.table("person_source")
    changes_df = data.changes(PERSON_ROW)
    snapshot_df = transactions.consistent_snapshot(
        extract_df, changes_df, PERSON, SNAPSHOT_CUTOFF
    )
    return snapshot_df.selectExpr(*PERSON_ROW.names, "event_time AS changed_at")


TRANSACTION_CONSISTENT_SNAPSHOT_SQL = f"""WITH {CHANGES},
unfinished AS (
    SELECT transaction_id FROM transacted GROUP BY transaction_id, data
    HAVING min(arrival_ts) >= TIMESTAMP '2025-03-05 03:10:00'),
applied AS (
    SELECT * FROM person_changes ANTI JOIN unfinished USING (transaction_id)
    WHERE arrival_ts < TIMESTAMP '2025-03-05 03:10:00')
SELECT * FROM {person_snapshot("applied")}"""


def transaction_apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign transactions to independent groups that can be replayed in parallel."""
    return transactions.find_replay_groups(Dataset(spark, data_dir).changes())


def rollback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that deleted rows during the incident, and all that depend on them."""
    during_incident = (col("event_time") >= INCIDENT_START) & (
        col("event_time") < INCIDENT_END
    )
    return transactions.rollback_impact(
        Dataset(spark, data_dir).changes(), is_delete() & during_incident
    )

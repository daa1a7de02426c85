"""Snapshot, time travel and change history queries on the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.times import utc
from tidetable.jobs.sql import rows_committed_on, run_sql
from tidetable.operators.history import LATEST
from tidetable.plans.dataset import (
    MEMBER_VALUES,
    Dataset,
    output,
    create_scratch_database,
    copy_member_table,
)
from tidetable.plans.sql_terms import COMMITTED_LOG, version_as_of, member_snapshot
from tidetable.reports import commits

COMMIT_DATE = "2025-03-03"
AS_OF = utc(2025, 3, 4)
INCREMENT_DAYS = ("2025-03-07", "2025-03-10")
DIFF_DAYS = ("2025-03-05", "2025-03-12")
PREVIEW_ROWS = 10
MIN_AGE = 30
PINCODE_REPORT = """
    SELECT pincode, count(*) AS member_count, count(salary) AS salary_count,
        avg(salary) AS avg_salary, max(age) AS max_age
    FROM IDENTIFIER(:members) WHERE age >= :min_age GROUP BY pincode"""

_TRANSITIONS_CTE = f"""transitions AS (
    SELECT *, lag(now) OVER (PARTITION BY id ORDER BY version_no) AS was
    FROM (SELECT *, if(op = 'delete', NULL, struct_pack(name, age, salary, pincode)) AS now
          FROM {COMMITTED_LOG}))"""


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows with their commit metadata, excluding uncommitted writes."""
    snapshot_df = Dataset(spark, data_dir).members().state()
    return output(snapshot_df, "id", *MEMBER_VALUES, "version_no", "commit_time")


SNAPSHOT_READ_SQL = f"""
SELECT id, name, age, salary, pincode, version_no, commit_time FROM {member_snapshot()}"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten current rows, ordered by id for a deterministic preview."""
    return (
        Dataset(spark, data_dir)
        .members()
        .first_rows(PREVIEW_ROWS)
        .select("id", *MEMBER_VALUES)
    )


TABLE_PREVIEW_SQL = f"""
SELECT id, name, age, salary, pincode FROM {member_snapshot()} ORDER BY id LIMIT 10"""


def commit_date_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for the current rows last written on ``COMMIT_DATE``."""
    current_df = (
        Dataset(spark, data_dir).members().state_of_keys_written_on(COMMIT_DATE)
    )
    current_df.createOrReplaceTempView("current_members")
    result_df = rows_committed_on(spark, "current_members", COMMIT_DATE)
    return output(result_df, "id", *MEMBER_VALUES, "version_no", "commit_time")


COMMIT_DATE_QUERY_JOB_SQL = f"{SNAPSHOT_READ_SQL} WHERE commit_time LIKE '20250303%'"


def sql_over_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table copy in the catalog and run a parameterized SQL report by postal code."""
    table_name = f"{create_scratch_database(spark)}.members"
    copy_member_table(Dataset(spark, data_dir).members(), LATEST).register(table_name)
    return run_sql(spark, PINCODE_REPORT, {"members": table_name, "min_age": MIN_AGE})


SQL_OVER_TABLE_SQL = f"""
SELECT pincode, count(*) AS member_count, count(salary) AS salary_count, avg(salary) AS avg_salary,
    max(age) AS max_age
FROM {member_snapshot()} WHERE age >= 30 GROUP BY pincode"""


def as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot at ``AS_OF``, before the ``pincode`` column was added."""
    members = Dataset(spark, data_dir).members()
    snapshot_df = members.state(members.version_at(AS_OF))
    return output(snapshot_df, "id", "name", "age", "salary", "version_no")


AS_OF_TIME_SQL = f"""
WITH in_force AS (
    SELECT max(version_no) FROM member_commits WHERE commit_time <= '20250304000000000')
SELECT id, name, age, salary, version_no FROM {member_snapshot("(SELECT * FROM in_force)")}"""


def incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per key between the end-of-day versions of ``INCREMENT_DAYS``."""
    members = Dataset(spark, data_dir).members()
    changes_df = members.incremental(*members.closing_versions(*INCREMENT_DAYS))
    return output(changes_df, "id", "version_no", "deleted", *MEMBER_VALUES)


INCREMENTAL_READ_SQL = f"""
SELECT id, version_no, op = 'delete' AS deleted, if(deleted, NULL, name) AS name,
    if(deleted, NULL, age) AS age, if(deleted, NULL, salary) AS salary,
    if(deleted, NULL, pincode) AS pincode
FROM {COMMITTED_LOG}
WHERE version_no > {version_as_of("20250307")} AND version_no <= {version_as_of("20250310")}
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inserts, updates and deletes between the end-of-day versions of ``DIFF_DAYS``."""
    members = Dataset(spark, data_dir).members()
    return members.diff(*members.closing_versions(*DIFF_DAYS))


VERSION_DIFF_SQL = f"""
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    o.name AS old_name, o.age AS old_age, o.salary AS old_salary, o.pincode AS old_pincode,
    n.name AS new_name, n.age AS new_age, n.salary AS new_salary, n.pincode AS new_pincode
FROM {member_snapshot(version_as_of("20250305"))} AS o
FULL JOIN {member_snapshot(version_as_of("20250312"))} AS n ON n.id = o.id
WHERE (o.id, o.name, o.age, o.salary, o.pincode)
    IS DISTINCT FROM (n.id, n.name, n.age, n.salary, n.pincode)"""


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with its validity interval."""
    audit_df = Dataset(spark, data_dir).members().audit_trail()
    validity_cols = ("valid_from", "valid_to", "is_current")
    return output(
        audit_df, "id", "version_no", "revision", "op", *MEMBER_VALUES, *validity_cols
    )


AUDIT_TRAIL_SQL = f"""
SELECT id, version_no, row_number() OVER by_version AS revision, op, name, age, salary, pincode,
    commit_time AS valid_from, lead(commit_time) OVER by_version AS valid_to,
    valid_to IS NULL AND op <> 'delete' AS is_current
FROM {COMMITTED_LOG} WINDOW by_version AS (PARTITION BY id ORDER BY version_no)"""


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes per record and commit, with old and new values."""
    changes_df = commits.column_changes(Dataset(spark, data_dir).members())
    value_cols = ("old_text", "new_text", "old_number", "new_number")
    return output(
        changes_df, "id", "version_no", "col_name", "commit_time", *value_cols
    )


COLUMN_CHANGE_AUDIT_SQL = f"""WITH {_TRANSITIONS_CTE},
cells AS (
    SELECT id, version_no, unnest(['name', 'age', 'salary', 'pincode']) AS col_name, commit_time,
        unnest([was.name]) AS old_text, unnest([now.name]) AS new_text,
        unnest([NULL, was.age, was.salary, was.pincode]) AS old_number,
        unnest([NULL, now.age, now.salary, now.pincode]) AS new_number
    FROM transitions WHERE was IS NOT NULL AND now IS NOT NULL)
SELECT * FROM cells
WHERE old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number"""


def commit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the effective inserts, updates, deletes and no-op writes in each commit."""
    counts_df = commits.count_changes_by_commit(Dataset(spark, data_dir).members())
    return output(
        counts_df,
        "version_no",
        "operation",
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    )


COMMIT_STATISTICS_SQL = f"""WITH {_TRANSITIONS_CTE}
SELECT version_no, operation,
    count(id) FILTER (was IS NULL AND now IS NOT NULL) AS inserted,
    count(id) FILTER (was IS NOT NULL AND now IS NOT NULL AND was IS DISTINCT FROM now) AS updated,
    count(id) FILTER (was IS NOT NULL AND now IS NULL) AS deleted,
    count(id) FILTER (was IS NOT DISTINCT FROM now) AS unchanged
FROM member_commits LEFT JOIN transitions USING (version_no) GROUP BY ALL"""


def metric_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count, total salary and average age at each version."""
    totals_df = commits.totals_by_version(
        Dataset(spark, data_dir).members(), ["salary", "age"]
    )
    metrics_df = totals_df.selectExpr("*", "try_divide(age_sum, age_count) AS avg_age")
    metric_cols = ("live_rows", "salary_count", "salary_sum", "avg_age")
    return output(metrics_df, "version_no", "commit_time", *metric_cols)


METRIC_BY_VERSION_SQL = f"""
WITH spans AS (
    SELECT *, lead(version_no) OVER (PARTITION BY id ORDER BY version_no) AS replaced_at
    FROM {COMMITTED_LOG})
SELECT c.version_no, c.commit_time, count(id) AS live_rows, count(salary) AS salary_count,
    sum(salary) AS salary_sum, avg(age) AS avg_age
FROM member_commits AS c LEFT JOIN spans AS s
    ON s.op <> 'delete' AND s.version_no <= c.version_no
    AND (s.replaced_at IS NULL OR s.replaced_at > c.version_no)
GROUP BY ALL"""

"""Schema evolution: add, drop, rename and widen table columns across writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tidetable.functions.times import DAY
from tidetable.jobs.tables import evolve_table, review_changes, upsert_then_delete
from tidetable.operators.nested import explode_leaf_values
from tidetable.plans.dataset import (
    MEMBER_VALUES,
    Dataset,
    output,
    create_scratch_database,
)
from tidetable.plans.keyed_writes import (
    FIRST_COMMIT_AT,
    STAFF_BATCHES,
    STAFF_COLUMNS,
    STAFF_SPEC,
    create_staff_table,
)
from tidetable.plans.sql_terms import member_snapshot, staff_snapshot, precombined_batch
from tidetable.reports.drift import commit_schema_changes
from tidetable.scratch import scratch_path
from tidetable.table import KeyedTable, TableSpec


def schema_evolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a batch that adds ``pincode`` to the staff table, then read it through the catalog."""
    data = Dataset(spark, data_dir)
    table_name = f"{create_scratch_database(spark)}.staff"
    table = create_staff_table(data, *STAFF_BATCHES[:3])
    table.register(table_name)
    batch_df = data.table("staff_widened")
    evolve_table(KeyedTable(spark, table.path), batch_df, at=FIRST_COMMIT_AT + 3 * DAY)
    return output(
        spark.table(table_name), *STAFF_COLUMNS, "pincode", "version_no", "commit_time"
    )


SCHEMA_EVOLUTION_JOB_SQL = f"""
SELECT id, name, age, salary, pincode, version_no,
    '2025030' || (version_no + 1) || '000000000' AS commit_time
FROM {staff_snapshot(*STAFF_BATCHES)}"""


def evolve_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a batch without ``pincode``; the column is retained and is null in the new rows."""
    table = create_staff_table(
        Dataset(spark, data_dir), "staff_widened", "staff_upserts"
    )
    return table.read().select(*table.schema.names)


EVOLVE_MISSING_COLUMNS_SQL = f"""
SELECT id, name, age, salary, pincode FROM {staff_snapshot("staff_widened", "staff_upserts")}"""


def evolve_alter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, widen and drop columns, then upsert a batch that re-adds ``salary``."""
    data = Dataset(spark, data_dir)
    column_renames = {"name": "full_name"}
    table = create_staff_table(data, "staff_upserts")
    table.alter(rename=column_renames, widen={"age": LongType()}, drop=["salary"])
    table.upsert(data.table("staff_widened").withColumnsRenamed(column_renames))
    return table.read().select(*table.schema.names)


EVOLVE_ALTER_COLUMNS_SQL = f"""
SELECT id, name AS full_name, age::BIGINT AS age, if(version_no = 2, salary, NULL) AS salary,
    pincode
FROM {staff_snapshot("staff_upserts", "staff_widened")}"""


def schema_change_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff members across an alter, an upsert and a delete, ignoring schema-only changes."""
    data = Dataset(spark, data_dir)
    column_renames = {"name": "full_name"}
    table = KeyedTable.create(spark, scratch_path(spark, "members"), STAFF_SPEC)
    first_commit = table.bulk_insert(
        data.members().state().select("id", *MEMBER_VALUES)
    )
    table.alter(rename=column_renames, widen={"age": LongType()}, drop=["pincode"])
    batch_df = data.table("staff_upserts").withColumnsRenamed(column_renames)
    *_, last_commit = upsert_then_delete(table, batch_df, data.table("staff_deletes"))
    return review_changes(
        spark, table.path, first_commit.version, last_commit.version
    ).rows


SCHEMA_CHANGE_REVIEW_JOB_SQL = f"""
WITH earlier AS {member_snapshot()}, batch AS {precombined_batch("staff_upserts", 3)},
later AS (
    SELECT id, name, age, salary
    FROM (FROM batch UNION ALL BY NAME FROM earlier ANTI JOIN batch USING (id))
    ANTI JOIN staff_deletes USING (id))
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    o.name AS old_full_name, o.age::BIGINT AS old_age, o.salary AS old_salary,
    n.name AS new_full_name, n.age::BIGINT AS new_age, n.salary AS new_salary
FROM earlier AS o FULL JOIN later AS n ON o.id = n.id
WHERE (o.id, o.name, o.age, o.salary) IS DISTINCT FROM (n.id, n.name, n.age, n.salary)"""


def evolve_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts with new fields in a struct, an array and a map; return one row per leaf."""
    data = Dataset(spark, data_dir)
    spec = TableSpec(keys=("contact_id",), tiebreak=("seq",))
    table = KeyedTable.create(spark, scratch_path(spark, "contacts"), spec)
    table.bulk_insert(data.table("contact_cards"))
    table.upsert(data.table("contact_updates"))
    return explode_leaf_values(
        table.read(), spec.keys, ["address", "phones", "channels"]
    )


EVOLVE_NESTED_SQL = """
WITH updated AS (
    SELECT * FROM contact_updates WHERE contact_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY contact_id)),
cards AS (
    SELECT contact_id, to_json(address) AS address, to_json(phones) AS phones,
        to_json(channels) AS channels FROM updated
    UNION ALL
    SELECT contact_id, to_json(address), to_json(phones), to_json(channels)
    FROM contact_cards ANTI JOIN updated USING (contact_id)),
slots AS (
    SELECT contact_id, 'address' AS section, '' AS slot, address AS item FROM cards
    UNION ALL SELECT contact_id, 'phones', key, value FROM cards, LATERAL json_each(phones)
    UNION ALL SELECT contact_id, 'channels', key, value FROM cards, LATERAL json_each(channels))
SELECT contact_id, section, slot, leaf.key AS field_name, leaf.value ->> '$' AS field_value
FROM slots, LATERAL json_each(item) AS leaf WHERE leaf.type <> 'NULL'"""


def schema_drift_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, removed or retyped by each commit to the member table."""
    changes_df = commit_schema_changes(Dataset(spark, data_dir).members().commits)
    change_cols = ("col_name", "change_kind", "old_type", "new_type")
    return output(changes_df, "version_no", *change_cols, "commit_time")


SCHEMA_DRIFT_VERSIONS_SQL = """
WITH listed AS (
    SELECT version_no, next_version, unnest(table_columns, recursive := true),
        generate_subscripts(table_columns, 1) AS place
    FROM (SELECT *, lead(version_no) OVER (ORDER BY version_no) AS next_version
          FROM member_commits)),
named AS (
    SELECT * FROM listed WHERE col_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY version_no, col_name)),
changed AS (
    SELECT coalesce(n.version_no, o.next_version) AS version_no,
        coalesce(n.col_name, o.col_name) AS col_name,
        CASE WHEN o.col_name IS NULL THEN 'added' WHEN n.col_name IS NULL THEN 'removed'
             WHEN o.col_type IS DISTINCT FROM n.col_type THEN 'retyped' END AS change_kind,
        o.col_type AS old_type, n.col_type AS new_type
    FROM named AS o FULL JOIN named AS n
        ON n.version_no = o.next_version AND n.col_name = o.col_name)
SELECT changed.*, commit_time FROM changed JOIN member_commits USING (version_no)
WHERE change_kind IS NOT NULL"""

"""Batch writes to keyed tables: loads, upserts, deletes and appends."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tidetable.functions.times import DAY, utc
from tidetable.jobs.tables import load_table, upsert_then_delete
from tidetable.operators.merge import (
    VERSION,
    has_non_null_key,
    precombine,
    precombine_with_aggregates,
)
from tidetable.plans.dataset import Dataset, age_decade, output, create_scratch_database
from tidetable.plans.sql_terms import staff_snapshot, precombined_batch
from tidetable.reports.commits import verify_rows
from tidetable.scratch import scratch_path
from tidetable.sources.files import spread
from tidetable.table import Conflict, KeyedTable, Merge, TableSpec

STAFF_SPEC = TableSpec(keys=("id",), order_by=("age",), tiebreak=("seq",))
STAFF_BATCHES = ("staff_load", "staff_upserts", "staff_deletes", "staff_widened")
STAFF_COLUMNS = ("id", "name", "age", "salary")
FIRST_COMMIT_AT = utc(2025, 3, 2)


def create_staff_table(
    dataset: Dataset, *batch_names: str, spec: TableSpec = STAFF_SPEC
) -> KeyedTable:
    """Create a staff table and commit one batch per day, using the first as the initial load."""
    table = KeyedTable.create(dataset.spark, scratch_path(dataset.spark, "staff"), spec)
    table.overwrite(dataset.table(batch_names[0]), at=FIRST_COMMIT_AT)
    for day_offset, batch_name in enumerate(batch_names[1:], start=1):
        write = table.delete if batch_name == "staff_deletes" else table.upsert
        write(dataset.table(batch_name), at=FIRST_COMMIT_AT + day_offset * DAY)
    return table


def initial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staff table's initial load and read it back through the catalog."""
    table_name = f"{create_scratch_database(spark)}.staff"
    batch_df = Dataset(spark, data_dir).table("staff_load")
    load_table(batch_df, scratch_path(spark, "staff"), table_name, STAFF_SPEC)
    return spark.table(table_name).select("id", "name", "age")


INITIAL_LOAD_JOB_SQL = f"SELECT id, name, age FROM {precombined_batch('staff_load', 1)}"


def bulk_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk insert the first batch without deduplication, keeping every row with a non-null key."""
    table_name = f"{create_scratch_database(spark)}.staff"
    batch_df = Dataset(spark, data_dir).table("staff_load")
    load_table(
        batch_df,
        scratch_path(spark, "staff"),
        table_name,
        TableSpec(keys=("id",)),
        bulk=True,
    )
    return output(spark.table(table_name), *batch_df.columns, "version_no")


BULK_INSERT_SQL = """
SELECT seq, id, name, age, 1::BIGINT AS version_no FROM staff_load WHERE id IS NOT NULL"""


def upsert_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff table, apply an upsert and a delete, and read it back through the catalog."""
    dataset = Dataset(spark, data_dir)
    path = scratch_path(spark, "staff")
    table_name = f"{create_scratch_database(spark)}.staff"
    load_table(dataset.table("staff_load"), path, table_name, STAFF_SPEC)
    batches = dataset.table("staff_upserts"), dataset.table("staff_deletes")
    upsert_then_delete(KeyedTable(spark, path), *batches)
    return output(spark.table(table_name), *STAFF_COLUMNS, "version_no")


UPSERT_DELETE_JOB_SQL = f"""
SELECT id, name, age, salary, version_no FROM {staff_snapshot(*STAFF_BATCHES[:3])}"""


def precombine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the upsert batch by key and add each key's input row count."""
    batch_df = (
        Dataset(spark, data_dir)
        .table("staff_upserts")
        .filter(has_non_null_key(STAFF_SPEC.keys))
    )
    keys = STAFF_SPEC.keys
    order_by = STAFF_SPEC.batch_order
    return precombine_with_aggregates(batch_df, keys, order_by, row_count=count("*"))


PRECOMBINE_BATCH_SQL = f"""
SELECT id, seq, name, age, salary, row_count
FROM {precombined_batch("staff_upserts", 1)}
JOIN (SELECT id, count(*) AS row_count FROM staff_upserts GROUP BY id) USING (id)"""


def upsert_by_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staff batches, never replacing a stored row with one that has a lower age."""
    spec = replace(STAFF_SPEC, conflict=Conflict.ORDERING)
    batch_names = ("staff_load", "staff_upserts", "staff_widened")
    table = create_staff_table(Dataset(spark, data_dir), *batch_names, spec=spec)
    return output(table.read(), *STAFF_COLUMNS, "pincode", "version_no")


UPSERT_BY_ORDERING_SQL = f"""
SELECT id, name, age, salary, pincode, version_no
FROM ({precombined_batch("staff_load", 1)} UNION ALL BY NAME {precombined_batch("staff_upserts", 2)}
      UNION ALL BY NAME {precombined_batch("staff_widened", 3)})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC NULLS LAST, version_no DESC) = 1"""


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff table and append the next batch without checking for existing keys."""
    dataset = Dataset(spark, data_dir)
    table = create_staff_table(dataset, "staff_load")
    table.insert(dataset.table("staff_upserts").select(*STAFF_COLUMNS))
    return output(table.read(), *STAFF_COLUMNS, "version_no")


INSERT_APPEND_SQL = f"""
SELECT id, name, age, NULL::DOUBLE AS salary, version_no FROM {precombined_batch("staff_load", 1)}
UNION ALL SELECT id, name, age, salary, 2 FROM staff_upserts WHERE id IS NOT NULL"""


def merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three commits with the unchanged base at read time and label each row's origin."""
    spec = replace(STAFF_SPEC, merge=Merge.ON_READ)
    table = create_staff_table(Dataset(spark, data_dir), *STAFF_BATCHES, spec=spec)
    in_base = col(VERSION) <= table.state.base_version(table.version)
    origin = when(in_base, "base").otherwise("change").alias("origin")
    return table.read().select(*STAFF_COLUMNS, "pincode", origin)


MERGE_ON_READ_SQL = f"""
SELECT id, name, age, salary, pincode, if(version_no = 1, 'base', 'change') AS origin
FROM {staff_snapshot(*STAFF_BATCHES)}"""


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a table partitioned by age decade, moving rows between partitions."""
    dataset = Dataset(spark, data_dir)
    spec = replace(STAFF_SPEC, partition_by=("age_decade",), merge=Merge.ON_WRITE)
    table = KeyedTable.create(spark, scratch_path(spark, "staff"), spec)
    table.overwrite(dataset.table("staff_load").withColumn("age_decade", age_decade()))
    table.upsert(dataset.table("staff_upserts").withColumn("age_decade", age_decade()))
    return table.read().select(*STAFF_COLUMNS, "age_decade")


PARTITIONED_UPSERT_SQL = f"""
SELECT id, name, age, salary, floor(age / 10)::INTEGER AS age_decade
FROM {staff_snapshot("staff_load", "staff_upserts")}"""


def composite_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items keyed by order and line number, keeping the latest row by ship date."""
    spec = TableSpec(keys=("l_orderkey", "l_linenumber"), order_by=("l_shipdate",))
    table = KeyedTable.create(spark, scratch_path(spark, "line-items"), spec)
    table.overwrite(spread(Dataset(spark, data_dir).table("lineitem"), *spec.keys))
    value_columns = ("l_shipdate", "l_partkey", "l_quantity", "l_extendedprice")
    return table.read().select(*spec.keys, *value_columns)


def as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit all four staff batches, then time travel to version 2 with that version's schema."""
    snapshot = create_staff_table(Dataset(spark, data_dir), *STAFF_BATCHES).snapshot(2)
    return output(snapshot.rows(), *snapshot.columns.schema.names, "version_no")


AS_OF_VERSION_SQL = f"""
SELECT id, name, age, salary, version_no FROM {staff_snapshot("staff_load", "staff_upserts")}"""


def stored_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff table's incremental changes for the three commits after its initial load."""
    table = create_staff_table(Dataset(spark, data_dir), *STAFF_BATCHES)
    changes_df = table.history().incremental(1, table.version)
    return output(
        changes_df, "id", "version_no", "deleted", "name", "age", "salary", "pincode"
    )


STORED_CHANGE_FEED_SQL = f"""
SELECT id, version_no, deleted, name, age, salary, pincode
FROM ({precombined_batch("staff_upserts", 2)} UNION ALL BY NAME {precombined_batch("staff_widened", 4)}
      UNION ALL BY NAME
      SELECT id, 3 AS version_no, true AS deleted
      FROM staff_deletes SEMI JOIN {staff_snapshot("staff_load", "staff_upserts")} USING (id))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_no DESC) = 1"""


def verify_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upsert batch against the stored table after the subsequent commits."""
    dataset = Dataset(spark, data_dir)
    actual_df = KeyedTable(
        spark, create_staff_table(dataset, *STAFF_BATCHES).path
    ).read()
    expected_df = precombine(
        dataset.table("staff_upserts"), STAFF_SPEC.keys, STAFF_SPEC.batch_order
    )
    return verify_rows(
        expected_df, actual_df, STAFF_SPEC.keys, ["name", "age", "salary"]
    )


VERIFY_WRITE_SQL = f"""
WITH compared AS (
    SELECT CASE WHEN stored.id IS NULL THEN 'missing' WHEN expected.id IS NULL THEN 'extra'
        WHEN (stored.name, stored.age, stored.salary)
            IS NOT DISTINCT FROM (expected.name, expected.age, expected.salary) THEN 'matching'
        ELSE 'differing' END AS found
    FROM {precombined_batch("staff_upserts", 2)} AS expected
    FULL JOIN {staff_snapshot(*STAFF_BATCHES)} AS stored ON stored.id = expected.id)
SELECT outcome, count(found) AS id_count
FROM (VALUES ('matching'), ('differing'), ('missing'), ('extra')) AS outcomes (outcome)
LEFT JOIN compared ON found = outcome GROUP BY outcome"""

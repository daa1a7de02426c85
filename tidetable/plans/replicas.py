"""Streaming CDC replication: apply source inserts, updates and deletes to replica tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampType

from tidetable.functions.times import utc
from tidetable.operators.envelope import SourceTable
from tidetable.operators.merge import IS_NOT_DELETED
from tidetable.operators.selection import Selection, TablePattern
from tidetable.plans import dataset
from tidetable.plans.dataset import PERSON, PERSON_ROW, Dataset
from tidetable.plans.sql_terms import CHANGES, latest_changes, person_snapshot
from tidetable.scratch import scratch_path
from tidetable.sources.literal import create_empty_dataframe
from tidetable.streaming.archive import read_archive, start_archive
from tidetable.streaming.database_replica import DatabaseReplica
from tidetable.streaming.joined_table import PARENT_LIVE, JoinedTable
from tidetable.streaming.replication import (
    CHANGED_AT,
    EvolvingReplica,
    ReplicationMode,
    Replica,
    start_fanout,
    start_replication,
)
from tidetable.table import upkeep

# Changes arrive up to three days late, and the stream ends on the 14th.
TOMBSTONE_CUTOFF = utc(2025, 3, 11)
FANOUT_TARGETS = {
    PERSON: PERSON_ROW,
    dataset.EMPLOYEES: dataset.EMPLOYEE_ROW,
    dataset.ADDRESS: dataset.ADDRESS_ROW,
    dataset.LOGINS: dataset.LOGIN_ROW,
}
REPLICATED_TABLES = Selection(
    include=[TablePattern("public", "%"), TablePattern("", "person")],
    exclude=[TablePattern("", "tmp%"), TablePattern("public", "attachment")],
)
REPLICATED_ROW = StructType(
    [
        *PERSON_ROW,
        dataset.ADDRESS_ROW["city"],
        dataset.EMPLOYEE_ROW["salary"],
        dataset.ADDRESS_ROW["person_id"],
    ]
)


def cdc_replication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the person table from its initial extract and the change stream."""
    data = Dataset(spark, data_dir)
    open_replica = partial(
        Replica, spark, scratch_path(spark, "persons"), PERSON, PERSON_ROW
    )
    extract_df = data.table("person_source")
    data.run_stream(
        lambda consumer: start_replication(
            consumer, open_replica(), ReplicationMode.EXISTING_AND_CHANGES, extract_df
        )
    )
    return open_replica().read().withColumnRenamed(CHANGED_AT, "changed_at")


CDC_REPLICATION_JOB_SQL = (
    f"WITH {CHANGES} SELECT * FROM {person_snapshot('person_changes')}"
)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the person table using only the raw archive."""
    archive_path = scratch_path(spark, "archive")
    start_archive(Dataset(spark, data_dir).consumer(), archive_path).awaitTermination()
    replica = Replica(spark, scratch_path(spark, "persons"), PERSON, PERSON_ROW)
    replica.rebuild(read_archive(spark, archive_path))
    return replica.read().withColumnRenamed(CHANGED_AT, "changed_at")


REPLAY_ARCHIVE_SQL = f"""WITH {CHANGES}
SELECT id, name, gender, time_stamp, event_time AS changed_at FROM person_changes
QUALIFY operation <> 'delete' AND 1 = row_number() OVER (
    PARTITION BY id ORDER BY event_time DESC, operation = 'delete' DESC, record DESC)"""


def purge_delete_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge person tombstones older than ``TOMBSTONE_CUTOFF`` and return all stored rows."""
    replica = Replica(spark, scratch_path(spark, "persons"), PERSON, PERSON_ROW)
    replica.apply(Dataset(spark, data_dir).records())
    upkeep.purge_tombstones(replica.table, col(CHANGED_AT) < TOMBSTONE_CUTOFF)
    base_df = replica.table.snapshot().base()
    return base_df.selectExpr(
        "id", f"NOT ({IS_NOT_DELETED}) AS deleted", f"{CHANGED_AT} AS changed_at"
    )


PURGE_DELETE_MARKERS_SQL = f"""WITH {CHANGES}
SELECT id, operation = 'delete' AS deleted, event_time AS changed_at
FROM {latest_changes("person_changes")} WHERE NOT deleted OR event_time >= TIMESTAMP '2025-03-11'"""


def stream_table_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to four replicas, each with its own schema, and return their union."""
    path = scratch_path(spark, "replicas")

    def open_replicas() -> list[Replica]:
        return [
            Replica(spark, f"{path}/{source}", source, row_schema)
            for source, row_schema in FANOUT_TARGETS.items()
        ]

    Dataset(spark, data_dir).run_stream(
        lambda consumer: start_fanout(consumer, open_replicas())
    )
    replica_dfs = (
        r.read().withColumn("source_table", lit(str(r.source))) for r in open_replicas()
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), replica_dfs
    )
    common_cols = ["source_table", "id", "time_stamp"]
    return union_df.select(
        *common_cols, *union_df.drop(*common_cols, CHANGED_AT).columns
    )


STREAM_TABLE_FANOUT_SQL = f"""WITH {CHANGES}
SELECT schema_name || '.' || table_name AS source_table, id, time_stamp,
    if(table_name IN ('person', 'employees'), name, NULL) AS name,
    if(table_name IN ('person', 'employees'), gender, NULL) AS gender,
    if(table_name = 'employees', salary, NULL) AS salary,
    if(table_name IN ('address', 'login_log'), person_id, NULL) AS person_id,
    if(table_name = 'address', city, NULL) AS city,
    if(table_name = 'login_log', succeeded, NULL) AS succeeded
FROM {latest_changes("changes", "schema_name, table_name, id")}
WHERE source_table IN ('public.person', 'public.employees', 'public.address', 'audit.login_log')
    AND operation <> 'delete'
"""


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate persons, inferring columns from the stream; return one row per non-null value."""
    open_replica = partial(
        EvolvingReplica, spark, scratch_path(spark, "persons"), PERSON
    )
    Dataset(spark, data_dir).run_stream(
        lambda consumer: start_replication(
            consumer, open_replica(), ReplicationMode.CHANGES
        )
    )
    # Keep the change timestamp as a null column so unpivot works even if no columns were inferred.
    replica_df = open_replica().read().withColumn(CHANGED_AT, lit(None).cast("string"))
    return replica_df.unpivot("id", None, "col_name", "col_value").filter(
        "col_value IS NOT NULL"
    )


STREAM_SCHEMA_EVOLUTION_SQL = f"""WITH {CHANGES}
SELECT live.id, field.key AS col_name, field.value ->> '$' AS col_value
FROM {latest_changes("person_changes")} AS live, LATERAL json_each(doc, '$.data') AS field
WHERE operation <> 'delete' AND field.key <> 'id'
    AND regexp_full_match(field.key, '[a-z][a-z0-9_]*')
    AND field.type NOT IN ('NULL', 'ARRAY', 'OBJECT')"""


def database_replication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all tables matching ``REPLICATED_TABLES`` and return their union."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "database")
    open_database = partial(
        DatabaseReplica, spark, path, REPLICATED_TABLES, REPLICATED_ROW
    )
    persons_df = data.table("person_source")
    extracts = {PERSON: persons_df, SourceTable("staging", "person"): persons_df}
    data.run_stream(
        lambda consumer: open_database().start(
            consumer, ReplicationMode.EXISTING_AND_CHANGES, extracts
        )
    )
    database = open_database()
    replica_dfs = (
        database.replica(source).read().select(*map(lit, source), "*")
        for source in database.tables()
    )
    source_fields = StructType.fromDDL("schema_name string, table_name string")
    schema = StructType([*source_fields, *REPLICATED_ROW]).add(
        "changed_at", TimestampType()
    )
    return reduce(DataFrame.union, replica_dfs, create_empty_dataframe(spark, schema))


DATABASE_REPLICATION_JOB_SQL = f"""WITH {CHANGES},
entries AS (
    SELECT * FROM changes
    WHERE (schema_name = 'public' AND table_name <> 'attachment' OR table_name = 'person')
        AND table_name NOT LIKE 'tmp%'
    UNION ALL BY NAME
    SELECT *, unnest(['public', 'staging']) AS schema_name, 'person' AS table_name,
        'load' AS operation
    FROM person_source)
SELECT schema_name, table_name, id, name, gender, time_stamp, city, salary, person_id,
    event_time AS changed_at
FROM {latest_changes("entries", "schema_name, table_name, id")} WHERE operation <> 'delete'
"""


def stream_joined_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized join of live addresses with each person's current name and gender."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "addresses")
    extract_df = data.table("person_source").select("id", "name", "gender")
    address_schema = StructType(
        [dataset.ADDRESS_ROW[name] for name in ("id", "person_id", "city")]
    )

    def open_joined_table() -> JoinedTable:
        address_replica = Replica(
            spark, f"{path}/addresses", dataset.ADDRESS, address_schema
        )
        person_replica = Replica(spark, f"{path}/persons", PERSON, extract_df.schema)
        return JoinedTable(
            address_replica, person_replica, "person_id", f"{path}/joined"
        )

    data.run_stream(lambda consumer: open_joined_table().start(consumer, extract_df))
    return (
        open_joined_table()
        .read()
        .withColumnsRenamed({"id": "address_id", PARENT_LIVE: "person_live"})
    )


STREAM_JOINED_TABLE_JOB_SQL = f"""WITH {CHANGES},
address_changes AS (SELECT * FROM changes WHERE schema_name = 'public' AND table_name = 'address')
SELECT a.id AS address_id, a.person_id, a.city, p.id IS NOT NULL AS person_live, p.name, p.gender
FROM {latest_changes("address_changes")} AS a
LEFT JOIN {person_snapshot("person_changes")} AS p ON p.id = a.person_id
WHERE a.operation <> 'delete'
"""

"""Input tables and declared schemas for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.functions.sql_text import literal
from tidetable.operators.envelope import (
    ID_ONLY,
    SourceTable,
    flatten_envelope,
    read_changes,
)
from tidetable.operators.history import MIN_VERSION, History
from tidetable.operators.merge import SYSTEM_COLUMNS
from tidetable.scratch import scratch_path
from tidetable.sources.files import (
    read_parquet,
    spread,
    get_repartition_count,
    estimate_task_count,
)
from tidetable.sources.stream import RECORD_SCHEMA, RecordStream
from tidetable.streaming.consumer import AVAILABLE_NOW_TRIGGER, Consumer
from tidetable.table import KeyedTable, Merge, TableSpec
from tidetable.table.importing import import_history

PERSON = SourceTable("public", "person")
PERSON_ROW = (
    StructType()
    .add("id", LongType())
    .add("name", StringType())
    .add("gender", StringType())
    .add("time_stamp", StringType())
)
EMPLOYEES = SourceTable("public", "employees")
EMPLOYEE_ROW = StructType([*PERSON_ROW]).add("salary", DoubleType())
_PERSON_CHILD_ROW = (
    StructType([*ID_ONLY]).add("time_stamp", StringType()).add("person_id", LongType())
)
ADDRESS = SourceTable("public", "address")
ADDRESS_ROW = StructType([*_PERSON_CHILD_ROW]).add("city", StringType())
LOGINS = SourceTable("audit", "login_log")
LOGIN_ROW = StructType([*_PERSON_CHILD_ROW]).add("succeeded", BooleanType())

MEMBER_VALUES = ("name", "age", "salary", "pincode")
MEMBER_SPEC = TableSpec(keys=("id",), merge=Merge.ON_READ)

_STAFF_SCHEMA = "seq bigint, id string, name string, age int"
_SCHEMAS = {
    "stream_records": RECORD_SCHEMA,
    "person_source": PERSON_ROW,
    "staff_load": _STAFF_SCHEMA,
    "staff_upserts": f"{_STAFF_SCHEMA}, salary double",
    "staff_deletes": "id string",
    "staff_widened": f"{_STAFF_SCHEMA}, salary double, pincode int",
    "member_log": """id string, version_no bigint, op string, name string, age int,
        salary double, pincode int""",
    "member_commits": """version_no bigint, commit_time string, operation string,
        table_columns array<struct<col_name: string, col_type: string>>""",
    "csv_lines": "file_path string, line_no bigint, line_text string",
}
_SYSTEM_COLUMN_MAPPING = {name.removeprefix("_"): name for name in SYSTEM_COLUMNS}


@dataclass(frozen=True)
class Dataset:
    """A directory containing one ``<name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table, using its declared schema if it has one."""
        return read_parquet(self.spark, self.path(name), _SCHEMAS.get(name))

    def records(self) -> DataFrame:
        """Read the stream records as a batch, partitioned for parsing."""
        return spread(self.table("stream_records"), "seq")

    def changes(
        self, row_schema: StructType = ID_ONLY, source: SourceTable | None = None
    ) -> DataFrame:
        """Read the stream's change events as a flattened batch."""
        return flatten_envelope(read_changes(self.records(), row_schema, source))

    def stream(self) -> RecordStream:
        """Return a streaming source that reads the records in place."""
        num_tasks = get_repartition_count(self.table("stream_records"))
        return RecordStream(self.spark, self.path("stream_records"), tasks=num_tasks)

    def consumer(self) -> Consumer:
        """Create a consumer that reads all available records in place and then stops."""
        checkpoint_path = scratch_path(self.spark, "checkpoint")
        num_partitions = estimate_task_count(self.table("stream_records"))
        return Consumer(
            self.stream(),
            checkpoint_path,
            trigger=AVAILABLE_NOW_TRIGGER,
            partitions=num_partitions,
        )

    def run_stream(self, start_query: Callable[[Consumer], StreamingQuery]) -> Consumer:
        """Run a streaming job to completion, then run it again from its checkpoint."""
        consumer = self.consumer()
        start_query(consumer).awaitTermination()
        start_query(replace(consumer)).awaitTermination()
        return consumer

    def member_log(self) -> DataFrame:
        """Read the member table's change log, including uncommitted writes."""
        return self.table("member_log").withColumnsRenamed(_SYSTEM_COLUMN_MAPPING)

    def members(self) -> History:
        """Return the member table's history."""
        commits_df = self.table("member_commits").withColumnsRenamed(
            _SYSTEM_COLUMN_MAPPING
        )
        return History(self.member_log(), commits_df, MEMBER_SPEC.keys)


def age_decade() -> Column:
    """Return age floor-divided by ten, so an age of -1 maps to -1."""
    return expr("int(floor(age / 10))")


def copy_member_table(history: History, min_version: int = MIN_VERSION) -> KeyedTable:
    """Create a writable copy of the member table with versions from ``min_version`` onward."""
    path = scratch_path(history.log.sparkSession, "members")
    return import_history(history, path, MEMBER_SPEC, min_version)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the shared directory to avoid table name collisions; return its name."""
    path = scratch_path(spark, "lake")
    name = path.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION {literal(path)}")
    return name


def output(df: DataFrame, *columns: str) -> DataFrame:
    """Select result columns; ``op``, ``version_no`` and ``commit_time`` alias system columns."""
    return df.selectExpr(
        *(f"{_SYSTEM_COLUMN_MAPPING.get(name, name)} AS {name}" for name in columns)
    )

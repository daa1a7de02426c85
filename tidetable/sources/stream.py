"""Sharded streams of binary records."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from tidetable.filesystem import Folder

RECORD_SCHEMA = (
    StructType()
    .add("seq", LongType())
    .add("shard_id", StringType())
    .add("partition_key", StringType())
    .add("arrival_ts", TimestampType())
    .add("data", BinaryType())
)
# Identifies each file in a stream. Filters on it prune files without opening them.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_KAFKA_POSITIONS = {"TRIM_HORIZON": "earliest", "LATEST": "latest"}


class StartPosition(StrEnum):
    """The position a consumer starts reading from on its first run."""

    TRIM_HORIZON = "TRIM_HORIZON"
    """At the oldest retained record."""

    LATEST = "LATEST"
    """After all existing records. New records are read regardless of their timestamps."""


@dataclass(frozen=True)
class RecordStream:
    """A stream of records, or of rows with a custom ``schema``.

    By default, reads existing and new Parquet files at ``path``. To use any installed Spark
    connector, omit ``path``, set ``format`` and ``options``, and use ``columns`` to map record
    columns to SQL expressions where the connector's names differ. The start position is passed
    through ``position_option``; Kafka's option is set automatically.

    Set ``tasks`` to repartition the records when the source has fewer shards than there are cores.
    """

    spark: SparkSession
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: StructType = RECORD_SCHEMA
    position_option: str = "startingPosition"
    tasks: int | None = None

    def follow(
        self,
        position: StartPosition = StartPosition.TRIM_HORIZON,
        skip_ids: Collection[int] = (),
    ) -> DataFrame:
        """Return a streaming DataFrame.

        Connectors start at ``position``; file sources exclude the file IDs in ``skip_ids``.
        """
        reader = self.spark.readStream
        if self.format == "kafka":
            reader = reader.option("startingOffsets", _KAFKA_POSITIONS[position])
        elif not self.path:
            reader = reader.option(self.position_option, str(position))
        df = self._load(reader)
        if skip_ids:
            df = df.filter(
                f"{_FILE_ID_EXPR} NOT IN ({', '.join(f'{id_:d}L' for id_ in skip_ids)})"
            )
        records = self._records(df)
        return (
            records.repartition(self.tasks, records.columns[0])
            if self.tasks
            else records
        )

    def retained(self) -> DataFrame:
        """Read the currently retained records. The source must support batch reads."""
        return self._records(self._load(self.spark.read))

    def files(self) -> dict[int, str]:
        """Return the stream's current file paths by file ID, or an empty dict for a connector."""
        if not self.path:
            return {}
        files = self.spark.read.load(
            self._pattern(), "binaryFile", recursiveFileLookup=True
        )
        return dict(files.selectExpr(_FILE_ID_EXPR, "path").collect())

    def count_in(self, paths: Collection[str]) -> int:
        """Count the records in the given stream files."""
        reader = (
            self.spark.read.format(self.format)
            .options(**self.options)
            .schema(self.schema)
        )
        return reader.load([*paths]).count() if paths else 0

    def in_batches(self, num_batches: int) -> RecordStream:
        """Return a copy throttled to read the current files in about ``num_batches`` batches."""
        limit = math.ceil(len(self.files()) / max(num_batches, 1))
        return replace(
            self, options={**self.options, "maxFilesPerTrigger": str(max(limit, 1))}
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.path:
            reader = reader.schema(self.schema)
            reader = reader.options(path=self._pattern(), recursiveFileLookup=True)
        return reader.load()

    def _pattern(self) -> str:
        """Return the path to load. Spark can only stream a single file through a glob pattern."""
        location = Folder(self.spark, self.path)
        parent, _, name = location.path.rpartition("/")
        return f"{parent}/{{{name}}}" if location.is_file() else location.path

    def _records(self, df: DataFrame) -> DataFrame:
        names = self.schema.names
        return df.selectExpr(
            *(f"{self.columns.get(name, name)} AS {name}" for name in names)
        )

"""Validate stream records and quarantine invalid ones instead of silently dropping them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.envelope import parse_envelope, reject_reason
from tidetable.streaming.consumer import Consumer


@dataclass(frozen=True)
class Quarantine:
    """Routes records to the ``verdict=accepted`` and ``verdict=rejected`` partitions of ``path``.

    A single query writes both, so each record is parsed once and lands in exactly one partition.
    A valid record must have every ``required`` field (all fields by default).
    """

    path: str
    row_schema: StructType
    required: Sequence[str] | None = None

    def start(self, consumer: Consumer) -> StreamingQuery:
        """Start or resume the validation query."""
        required = self.row_schema.names if self.required is None else self.required
        validated_df = (
            parse_envelope(
                consumer.records(), self.row_schema, ["record_type", "operation"]
            )
            .withColumn("reason", reject_reason(required))
            .selectExpr(
                "seq",
                "reason",
                "IF(reason IS NULL, NULL, record) AS record",
                "IF(reason IS NULL, row, NULL) AS row",
                "operation",
                "IF(reason IS NULL, 'accepted', 'rejected') AS verdict",
            )
        )
        writer = validated_df.writeStream.format("parquet").partitionBy("verdict")
        return consumer.start(writer.option("path", self.path))

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Return ``seq``, the row fields and ``operation`` for accepted records."""
        return self._read(spark, "accepted").select("seq", "row.*", "operation")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Return ``seq``, ``reason`` and the raw payload for rejected records."""
        return self._read(spark, "rejected").select("seq", "reason", "record")

    def _read(self, spark: SparkSession, verdict: str) -> DataFrame:
        schema = StructType().add("seq", LongType()).add("row", self.row_schema)
        for name in ("reason", "record", "operation", "verdict"):
            schema.add(name, StringType())
        return (
            spark.read.schema(schema)
            .parquet(self.path)
            .filter(col("verdict") == verdict)
        )

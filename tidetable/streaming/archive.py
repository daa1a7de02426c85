"""Archive raw payloads as text for replay after the stream's retention period expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidetable.operators.envelope import decode_payload
from tidetable.streaming.consumer import Consumer


def start_archive(consumer: Consumer, path: str) -> StreamingQuery:
    """Append each payload, unparsed and unfiltered, as a JSON line ``{"record": "<text>"}``."""
    return consumer.append_files(
        decode_payload(consumer.records()).select("record"), path, "json"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived payloads into a ``record`` column."""
    return spark.read.schema("record string").json(path)

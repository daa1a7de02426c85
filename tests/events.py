"""Synthetic CDC events and a file-based stream producer."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidetable import Consumer, RecordStream
from tidetable.functions.times import MINUTE, utc
from tidetable.sources.literal import create_dataframe
from tidetable.sources.stream import RECORD_SCHEMA
from tidetable.streaming.consumer import AVAILABLE_NOW_TRIGGER

START = utc(2025, 3, 1)


def at(minute: float) -> datetime:
    """Return ``START`` plus ``minute`` minutes as naive UTC, matching ``plain_rows`` output."""
    return (START + minute * MINUTE).replace(tzinfo=None)


def make_event(
    record_id,
    operation="update",
    minute=0.0,
    table="person",
    transaction=None,
    **fields,
) -> bytes:
    """Build the JSON payload of a CDC event timestamped ``minute`` minutes after ``START``."""
    metadata = {
        "timestamp": f"{at(minute):%Y-%m-%dT%H:%M:%S.%f}Z",
        "operation": operation,
        "schema-name": "public",
        "table-name": table,
        "transaction-id": transaction,
    }
    return json.dumps(
        {"data": {"id": record_id, **fields}, "metadata": metadata}
    ).encode()


def records(spark: SparkSession, payloads) -> DataFrame:
    """Build a batch of stream records from payloads, with consecutive sequence numbers."""
    rows = [
        (seq, "shard", "key", START, payload) for seq, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, rows, RECORD_SCHEMA)


class Producer:
    """Writes payloads to a file-based stream, one Parquet file per ``send`` call."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = folder
        self.stream = RecordStream(spark, str(folder / "stream"))
        self._sent = 0
        (folder / "stream").mkdir()

    def send(self, *payloads: bytes, arrival_minute: float = 60) -> None:
        arrival_time = START + arrival_minute * MINUTE
        rows = [
            dict(zip(RECORD_SCHEMA.names, (seq, "shard", "key", arrival_time, payload)))
            for seq, payload in enumerate(payloads, self._sent)
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(RECORD_SCHEMA))
        pq.write_table(table, self.folder / "stream" / f"{self._sent:06d}.parquet")
        self._sent += len(payloads)

    def consumer(self, name: str = "checkpoint", **settings) -> Consumer:
        """Create a consumer that processes all available records and then stops."""
        return Consumer(
            self.stream,
            str(self.folder / name),
            trigger=AVAILABLE_NOW_TRIGGER,
            **settings,
        )

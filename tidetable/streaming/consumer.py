"""A stream consumer that checkpoints its position so it can resume after a restart."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidetable.filesystem import Folder
from tidetable.session import scoped_settings
from tidetable.sources.stream import RecordStream, StartPosition
from tidetable.table import KeyedTable, Progress

BatchHandler = Callable[[DataFrame, Progress], object]
TableWrite = Callable[..., object]

# A trigger that processes all available data and then stops the query.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_IDENTITY_FILE = "consumer.json"
_QUERY_SETTINGS = {
    # Evict expired state with the next data batch instead of running extra no-data batches.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Merge session windows before the shuffle, so a hot key shuffles sessions instead of rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Consumer:
    """A stream reader with its own checkpoint.

    ``trigger`` holds the arguments for ``DataStreamWriter.trigger``. ``partitions`` overrides the
    session's shuffle partition count. This matters for stateful jobs: Spark never coalesces their
    partitions, and the count is fixed when the query first starts.
    """

    stream: RecordStream
    checkpoint: str
    position: StartPosition = StartPosition.TRIM_HORIZON
    trigger: Mapping[str, object] = field(default_factory=dict)
    partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that reads the stream."""
        return self.stream.spark

    def records(self) -> DataFrame:
        """Return a streaming DataFrame starting at this consumer's initial position."""
        return self.stream.follow(self.position, self.skipped_files)

    @property
    def skipped_files(self) -> list[int]:
        """IDs of the files that already existed when this consumer first started at ``LATEST``."""
        return self._identity.get("skipped_files", [])

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this consumer's checkpoint."""
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with scoped_settings(self.spark, _QUERY_SETTINGS | conf):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def append_files(
        self, df: DataFrame, path: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append rows to a directory. Spark's file sink gives readers exactly-once semantics."""
        return self.start(df.writeStream.format(file_format).option("path", path))

    def write_updates(
        self, aggregated_df: DataFrame, table: KeyedTable, write_fn: TableWrite
    ) -> StreamingQuery:
        """Write each micro-batch's updated aggregate rows to a table, exactly once."""

        def process_batch(batch: DataFrame, progress: Progress) -> None:
            if table.has_reached(progress):
                # Force evaluation: Spark only saves a batch's state when its rows are computed.
                batch.write.format("noop").mode("append").save()
            write_fn(table, batch, progress=progress)

        return self.for_each_batch(aggregated_df, process_batch, "update")

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch; an exception in the handler fails the query.

        A batch may be replayed after a failure, with the same ``Progress``. Batch IDs restart
        with a new checkpoint, so ``Progress`` also includes this checkpoint's unique writer ID.
        """
        writer_id = self._identity["id"]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, Progress(writer_id, batch_id))

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    @cached_property
    def _identity(self) -> dict:
        """Consumer metadata, saved with the checkpoint on first start before any record is read."""
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        if checkpoint_dir.has(_IDENTITY_FILE):
            return json.loads(checkpoint_dir.read_text(_IDENTITY_FILE))
        skip_ids = (
            [*self.stream.files()] if self.position == StartPosition.LATEST else []
        )
        identity = {"id": uuid.uuid4().hex, "skipped_files": skip_ids}
        checkpoint_dir.publish_text(_IDENTITY_FILE, json.dumps(identity))
        return identity

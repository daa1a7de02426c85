"""Preview the first rows of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidetable.operators.envelope import parse_complete_rows
from tidetable.scratch import materialize, temporary_path
from tidetable.sources.literal import create_empty_dataframe
from tidetable.sources.stream import RecordStream
from tidetable.streaming.consumer import AVAILABLE_NOW_TRIGGER, Consumer
from tidetable.table import Progress

# Number of earliest records to scan per requested row before falling back to the full batch.
RECORDS_SCANNED_PER_ROW = 50


def preview_stream(
    stream: RecordStream, row_schema: StructType, rows: int = 20
) -> DataFrame:
    """Return the first complete rows by ``seq``, untruncated and deduplicated.

    The preview uses a temporary checkpoint, so it doesn't affect other consumers' offsets. It
    stops after processing all available records.
    """
    preview_df = parse_complete_rows(
        create_empty_dataframe(stream.spark, stream.schema), row_schema
    )

    def update_preview(batch: DataFrame, _: Progress) -> None:
        nonlocal preview_df
        parsed_df = parse_complete_rows(
            _limit_preview_batch(batch, row_schema, rows), row_schema
        )
        preview_df = materialize(
            parsed_df.unionByName(preview_df).distinct().orderBy("seq").limit(rows)
        )

    with temporary_path(stream.spark, "preview") as checkpoint:
        consumer = Consumer(stream, checkpoint, trigger=AVAILABLE_NOW_TRIGGER)
        payloads = consumer.records().select("seq", "data")
        consumer.for_each_batch(payloads, update_preview).awaitTermination()
    return preview_df.orderBy("seq")


def _limit_preview_batch(
    batch: DataFrame, row_schema: StructType, rows: int
) -> DataFrame:
    """Return the earliest records if they contain enough complete rows, else the full batch."""
    earliest_df = materialize(
        batch.orderBy("seq").limit(rows * RECORDS_SCANNED_PER_ROW)
    )
    complete_count = (
        parse_complete_rows(earliest_df, row_schema).select("seq").distinct().count()
    )
    return earliest_df if complete_count >= rows else batch

"""Commands that read a stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tidetable.cli.options import (
    KEEP_VERSIONS,
    KEYS,
    LAYOUT_OPTIONS,
    NAME,
    ORDER_BY,
    OUTPUT,
    SELECTION_OPTIONS,
    SOURCE,
    TABLE,
    Arguments,
    job,
    needs,
    pair,
    make_list_option,
    make_option,
)
from tidetable.operators.envelope import SourceTable
from tidetable.operators.selection import Selection
from tidetable.sources.files import read_parquet
from tidetable.sources.stream import RecordStream, StartPosition
from tidetable.streaming.archive import read_archive, start_archive
from tidetable.streaming.consumer import AVAILABLE_NOW_TRIGGER, Consumer
from tidetable.streaming.database_replica import DatabaseReplica
from tidetable.streaming.joined_table import JoinedTable
from tidetable.streaming.preview import preview_stream
from tidetable.streaming.quarantine import Quarantine
from tidetable.streaming.recovery import run_with_restarts
from tidetable.streaming.replication import ReplicationMode, Replica, start_replication
from tidetable.streaming.upsert import TableLayout, UpsertRules, start_upsert
from tidetable.table.spec import DEFAULT_BUCKETS

_ROW_SCHEMA = needs(
    "--row-schema", "the source row's columns, such as 'id bigint, name string'"
)
_MODE = needs("--mode", "what to copy", type=ReplicationMode, choices=ReplicationMode)
_BUCKETS = make_option(
    "--buckets", "partitions by a hash of the key", type=int, default=DEFAULT_BUCKETS
)
_REPLICA = (TABLE, SOURCE, _ROW_SCHEMA, KEYS, _BUCKETS, KEEP_VERSIONS)
_STREAM = (
    make_option("--stream", "folder of Parquet records; leave out for a connector"),
    make_option("--format", "Spark source of the records", default="parquet"),
    make_list_option("--options", "source options as name=value", type=pair),
    make_list_option("--columns", "record columns as name=expression", type=pair),
    make_option(
        "--position-option",
        "a connector's start option",
        default=RecordStream.position_option,
    ),
    make_option(
        "--tasks", "deal the records of a few shards out to this many tasks", type=int
    ),
)
_CONSUMER = (
    *_STREAM,
    needs("--checkpoint", "folder for the consumer's place in the stream"),
    make_option(
        "--position",
        "where to begin at first",
        choices=StartPosition,
        default="TRIM_HORIZON",
    ),
    make_option(
        "--catch-up", "end once the stream is worked through", action="store_true"
    ),
    make_option(
        "--restarts", "how often to restart after a failure", type=int, default=0
    ),
)


@job(
    "stream-upsert",
    *_CONSUMER,
    TABLE,
    _ROW_SCHEMA,
    KEYS,
    ORDER_BY,
    *LAYOUT_OPTIONS,
    NAME,
)
def _stream_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a stream's complete rows into a keyed table."""
    rules = UpsertRules(_row_schema(args), (*args.keys,), (*args.order_by,))
    layout = TableLayout(
        (*args.partition_by,),
        dict(args.key_partitions),
        args.merge,
        args.keep_versions,
        args.name,
    )
    _consume(
        spark, args, lambda consumer: start_upsert(consumer, args.table, rules, layout)
    )


@job(
    "replicate",
    *_CONSUMER,
    *_REPLICA,
    _MODE,
    make_option("--extract", "the table's existing rows"),
)
def _replicate(spark: SparkSession, args: Arguments) -> None:
    """Replicate a source table using a full load, CDC, or both."""
    replica = _build_replica(spark, args)
    extract_df = args.extract and read_parquet(spark, args.extract)
    _consume(
        spark,
        args,
        lambda consumer: start_replication(consumer, replica, args.mode, extract_df),
    )


@job(
    "replicate-database",
    *_CONSUMER,
    OUTPUT,
    *SELECTION_OPTIONS,
    _ROW_SCHEMA,
    KEYS,
    _BUCKETS,
    _MODE,
    make_list_option(
        "--extracts", "existing rows as schema.table=<Parquet path>", type=pair
    ),
)
def _replicate_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replicate all selected tables, including ones added later, and report per-table counts."""
    selection = Selection(args.include, args.exclude)
    keys = (*args.keys,)
    replica = DatabaseReplica(
        spark, args.output, selection, _row_schema(args), keys, args.buckets
    )
    extracts = {
        SourceTable.parse(name): read_parquet(spark, path)
        for name, path in args.extracts
    }
    _consume(spark, args, lambda consumer: replica.start(consumer, args.mode, extracts))
    return replica.statistics()


@job(
    "stream-join",
    *_CONSUMER,
    TABLE,
    SOURCE,
    _ROW_SCHEMA,
    KEYS,
    needs("--on", "the source's column that holds the parent's key"),
    needs("--parent", "schema.table", type=SourceTable.parse),
    needs("--parent-schema", "the parent's key, followed by the columns to join"),
    make_option("--extract", "the parent table's existing rows"),
    _BUCKETS,
)
def _stream_join(spark: SparkSession, args: Arguments) -> None:
    """Maintain a materialized join between a source table and its parent table."""
    make_replica = partial(Replica, spark, buckets=args.buckets)
    parent_schema = StructType.fromDDL(args.parent_schema)
    children = make_replica(
        f"{args.table}/children", args.source, _row_schema(args), args.keys
    )
    parents = make_replica(
        f"{args.table}/parents", args.parent, parent_schema, parent_schema.names[:1]
    )
    joined_table = JoinedTable(children, parents, args.on, args.table, args.buckets)
    extract_df = args.extract and read_parquet(spark, args.extract)
    _consume(spark, args, lambda consumer: joined_table.start(consumer, extract_df))


@job("archive", *_CONSUMER, OUTPUT)
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive every payload of a stream as JSON files."""
    _consume(spark, args, lambda consumer: start_archive(consumer, args.output))


@job("rebuild", needs("--archive", "archive folder"), *_REPLICA)
def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a replica from the archive."""
    _build_replica(spark, args).rebuild(read_archive(spark, args.archive))


@job("quarantine", *_CONSUMER, OUTPUT, _ROW_SCHEMA)
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split a stream into accepted rows and rejected records."""
    _consume(spark, args, Quarantine(args.output, _row_schema(args)).start)


@job("preview", *_STREAM, _ROW_SCHEMA)
def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print a stream's first complete rows."""
    return preview_stream(_stream(spark, args), _row_schema(args), args.rows)


def _row_schema(args: Arguments) -> StructType:
    return StructType.fromDDL(args.row_schema)


def _stream(spark: SparkSession, args: Arguments) -> RecordStream:
    source_args = (args.stream, args.format, dict(args.options), dict(args.columns))
    return RecordStream(
        spark, *source_args, position_option=args.position_option, tasks=args.tasks
    )


def _consume(
    spark: SparkSession,
    args: Arguments,
    start: Callable[[Consumer], StreamingQuery | None],
) -> None:
    trigger = AVAILABLE_NOW_TRIGGER if args.catch_up else {}
    consumer = Consumer(_stream(spark, args), args.checkpoint, args.position, trigger)

    def run_query() -> None:
        if query := start(consumer):
            query.awaitTermination()

    run_with_restarts(run_query, args.restarts)


def _build_replica(spark: SparkSession, args: Arguments) -> Replica:
    layout_args = (args.keys, args.buckets, args.keep_versions)
    return Replica(spark, args.table, args.source, _row_schema(args), *layout_args)

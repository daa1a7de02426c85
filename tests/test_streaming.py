"""Tests for streaming jobs, covering restarts, replayed batches and late events."""

from __future__ import annotations

import logging
import math
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructType
from pyspark.sql.streaming import DataStreamReader

from tests.comparing import assert_same_rows, plain_rows
from tests.events import START, Producer, at, make_event, records
from tidetable import (
    Consumer,
    KeyedTable,
    RecordStream,
    SourceTable,
    StartPosition,
    TableSpec,
)
from tidetable.functions.times import HOUR, MINUTE, SECOND
from tidetable.jobs.validation import validate_replica
from tidetable.operators.selection import Selection, TablePattern
from tidetable.sources.literal import create_dataframe
from tidetable.streaming import event_time, monitoring
from tidetable.streaming.archive import read_archive, start_archive
from tidetable.streaming.commit_feed import open_mirror, start_summary_feed
from tidetable.streaming.consumer import AVAILABLE_NOW_TRIGGER
from tidetable.streaming.database_replica import DatabaseReplica
from tidetable.streaming.joined_table import JoinedTable
from tidetable.streaming.preview import preview_stream
from tidetable.streaming.quarantine import Quarantine
from tidetable.streaming.recovery import run_with_restarts
from tidetable.streaming.replication import (
    EvolvingReplica,
    ReplicationMode,
    Replica,
    start_fanout,
    start_replication,
)
from tidetable.streaming.upsert import (
    TableLayout,
    UpsertRules,
    open_counting_table,
    start_counting_upsert,
    start_upsert,
)
from tidetable.table import Merge
from tidetable.table.summary import IncrementalSummary

ROW_SCHEMA = StructType().add("id", LongType()).add("name", StringType())
RULES = UpsertRules(ROW_SCHEMA, keys=("id",), order_by=("name",))
PERSON = SourceTable("public", "person")


@pytest.fixture
def producer(spark, tmp_path) -> Producer:
    return Producer(spark, tmp_path)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def parsed_files(monkeypatch) -> dict[Path, int]:
    """Record each input file parsed by ``Replica.changes`` and its size at parse time."""
    file_sizes = {}

    def record_input_files(replica, batch_df, original_changes=Replica.changes):
        for uri in batch_df.inputFiles():
            file = Path(unquote(urlparse(uri).path))
            file_sizes[file] = file.stat().st_size
        return original_changes(replica, batch_df)

    monkeypatch.setattr(Replica, "changes", record_input_files)
    return file_sizes


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Return a runner that crashes a query right after a table commit, forcing a batch replay."""

    def run(table_path: str, start_query) -> None:
        original_publish = KeyedTable.publish

        def publish_then_fail(table, state):
            original_publish(table, state)
            if table.path == table_path and state.commits:
                raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "publish", publish_then_fail)
            start_query().awaitTermination()

    return run


def read_table_rows(spark, path: str, *columns: str) -> list[tuple]:
    return sorted(plain_rows(KeyedTable(spark, path).read().select(*columns)))


def test_upsert_logs_every_batch_and_skips_empty_commits(spark, producer, path, caplog):
    caplog.set_level(logging.INFO, "tidetable")
    for payloads in (
        [make_event(1, name="b")],
        [b"not json"],
        [make_event(1, name="a"), make_event(2, name="")],
    ):
        producer.send(*payloads)
        start_upsert(producer.consumer(), path, RULES).awaitTermination()
    assert read_table_rows(spark, path, "id", "name", "_version_no") == [
        (1, "b", 1),
        (2, "", 2),
    ]
    assert [message for message in caplog.messages if message.startswith("batch")] == [
        "batch 0 has 1 rows",
        "batch 1 has 0 rows",
        "batch 2 has 2 rows",
    ]


def test_batch_from_new_checkpoint_is_not_treated_as_replay(spark, producer, path):
    for id_ in (1, 2):
        producer.send(make_event(id_, name="a"))
        start_upsert(
            producer.consumer(f"checkpoint-{id_}"), path, RULES
        ).awaitTermination()
    assert read_table_rows(spark, path, "id") == [(1,), (2,)]


def test_start_position_applies_only_to_first_run(spark, producer, path):
    for payload in (b"before the start", b"while stopped", b"while stopped again"):
        producer.send(payload)
        start_archive(
            producer.consumer(position=StartPosition.LATEST), path
        ).awaitTermination()
    archived = sorted(record for (record,) in plain_rows(read_archive(spark, path)))
    assert archived == ["while stopped", "while stopped again"]


def test_latest_start_position_receives_records_from_lagging_shard(
    spark, producer, path
):
    for payload, arrival_minute in ((b"before the start", 60), (b"stamped earlier", 5)):
        producer.send(payload, arrival_minute=arrival_minute)
        start_archive(
            producer.consumer(position=StartPosition.LATEST), path
        ).awaitTermination()
    assert plain_rows(read_archive(spark, path)) == [("stamped earlier",)]


def test_upsert_maintains_partitioned_copy_on_write_table_with_full_history(
    spark, producer, path
):
    layout = TableLayout(
        key_partitions={"odd": "pmod(id, 2)"}, merge=Merge.ON_WRITE, name="streamed"
    )
    files = []
    for payloads in (
        [make_event(1, name="a"), make_event(2, name="a")],
        [make_event(1, name="b")],
    ):
        producer.send(*payloads)
        start_upsert(producer.consumer(), path, RULES, layout).awaitTermination()
        base_df = KeyedTable(spark, path).snapshot().base_scan()
        files.append(dict(plain_rows(base_df.select("odd", "_metadata.file_path"))))
    assert (
        files[0][0] == files[1][0]
        and files[0][1] != files[1][1]
        and "/odd=1/" in files[1][1]
    )
    for df in (base_df, spark.table("streamed")):
        assert sorted(plain_rows(df.select("id", "name"))) == [(1, "b"), (2, "a")]
    assert KeyedTable(spark, path).spec.keep_versions is None


@pytest.mark.parametrize("position", StartPosition)
def test_connector_receives_start_position_and_maps_columns(
    spark, tmp_path, path, monkeypatch, position
):
    options = []
    original_option = DataStreamReader.option
    monkeypatch.setattr(
        DataStreamReader,
        "option",
        lambda *args: options.append(args[1:]) or original_option(*args),
    )
    column_mapping = {
        "seq": "value",
        "shard_id": "'only'",
        "partition_key": "'key'",
        "arrival_ts": "timestamp",
        "data": "binary(string(value))",
    }
    stream = RecordStream(
        spark, None, "rate-micro-batch", {"rowsPerBatch": "2"}, column_mapping
    )
    consumer = Consumer(stream, str(tmp_path / "checkpoint"), position, {"once": True})
    start_archive(consumer, path).awaitTermination()
    assert sorted(plain_rows(read_archive(spark, path))) == [("0",), ("1",)]
    assert ("startingPosition", position) in options


def test_counts_stay_exact_with_crashes_before_and_after_commit(spark, producer, path):
    commit_counts = []

    def crashing_upsert(table, batch_df, progress) -> None:
        table.audit = lambda _: 1 / (len(commit_counts) != 1)
        table.upsert(batch_df, progress=progress)
        if len(commit_counts) == 2:
            raise ConnectionError

    def run() -> None:
        table = open_counting_table(spark, path, RULES)
        commit_counts.append(len(table.state.commits))
        start_counting_upsert(
            producer.consumer(), table, RULES, crashing_upsert
        ).awaitTermination()

    for payloads in (
        [make_event(1, name="b"), make_event(1, name="a")],
        [make_event(1, name="a")],
    ):
        producer.send(*payloads)
        run_with_restarts(run, restarts=2)
    assert commit_counts == [0, 0, 1, 1]
    assert read_table_rows(spark, path, "name", "applied_rows") == [("b", 3)]


def test_progress_log_metrics_are_exact_across_restart(spark, producer, tmp_path, path):
    timestamps = (START + HOUR + seconds * SECOND for seconds in (0, 2, 60, 64))
    producer.send(make_event(1, name="a"), b"junk", arrival_minute=50)
    producer.send(make_event(2, name="a"), arrival_minute=59)
    for _ in range(2):
        stream = producer.stream.in_batches(2)
        consumer = Consumer(
            stream, str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW_TRIGGER
        )
        monitoring.start_upsert_with_progress_log(
            consumer,
            path,
            f"{path}-log",
            RULES,
            clock=lambda: next(timestamps, START + 2 * HOUR),
        ).awaitTermination()
        producer.send(b"later")
    log_table = KeyedTable(spark, f"{path}-log")
    assert read_table_rows(spark, log_table.path, *log_table.schema.names) == [
        (0, 2, 1, 1, 2000.0, 1.0, at(60) + 2 * SECOND, 602_000.0, 602_000.0),
        (1, 1, 1, 0, 4000.0, 0.25, at(61) + 4 * SECOND, 124_000.0, 124_000.0),
        (2, 1, 0, 0, 0.0, None, at(120), 3_600_000.0, 3_600_000.0),
    ]


def test_quarantine_accounts_for_all_records_across_restarts(spark, producer, path):
    quarantine = Quarantine(path, ROW_SCHEMA)
    for payloads in (
        [make_event(1, name="a"), b"\xff"],
        [make_event(2), make_event(3, name="")],
    ):
        producer.send(*payloads)
        quarantine.start(producer.consumer()).awaitTermination()
    assert sorted(plain_rows(quarantine.accepted(spark).select("seq", "id"))) == [
        (0, 1),
        (3, 3),
    ]
    assert sorted(plain_rows(quarantine.rejected(spark))) == [
        (1, "malformed", "\N{REPLACEMENT CHARACTER}"),
        (2, "missing_name", make_event(2).decode()),
    ]


@pytest.mark.parametrize("junk", [1, 500])
def test_preview_skips_invalid_records_and_stops_query(spark, producer, junk):
    producer.send(
        *[make_event(1)] * junk,
        make_event(2, name="b"),
        make_event(2, name="c"),
        make_event(3, name="d"),
    )
    preview_df = preview_stream(producer.stream, ROW_SCHEMA, rows=2)
    assert plain_rows(preview_df) == [
        (junk, 2, "b", "update"),
        (junk + 1, 2, "c", "update"),
    ]
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (ReplicationMode.EXISTING, [(1, "old", None), (2, "old", None)]),
        (ReplicationMode.EXISTING_AND_CHANGES, [(2, "old", None), (3, None, at(1))]),
        (ReplicationMode.CHANGES, [(3, None, at(1))]),
    ],
)
def test_replication_modes_ignore_late_update_after_delete(
    spark, producer, path, mode, expected
):
    extract_df = create_dataframe(spark, [(1, "old"), (2, "old")], ROW_SCHEMA)
    late_event = make_event(1, minute=4, name="late")
    for payloads in (
        [make_event(1, "delete", 5), make_event(3, minute=1)],
        [late_event],
    ):
        producer.send(*payloads)
        replica = Replica(spark, path, PERSON, ROW_SCHEMA)
        if query := start_replication(producer.consumer(), replica, mode, extract_df):
            query.awaitTermination()
        extract_df = extract_df.withColumn("name", lit("must not be loaded"))
    assert sorted(plain_rows(replica.read())) == expected


def test_fanout_completes_partially_committed_batch(spark, producer, path):
    person, address = (
        Replica(spark, f"{path}/{name}", SourceTable("public", name), ROW_SCHEMA)
        for name in ("person", "address")
    )
    producer.send(make_event(1, name="p"), make_event(1, table="address", name="a"))
    address.table.audit = lambda _: 1 / 0
    with pytest.raises(StreamingQueryException):
        start_fanout(producer.consumer(), [person, address]).awaitTermination()
    assert [len(replica.table.state.commits) for replica in (person, address)] == [1, 0]
    address.table.audit = None
    start_fanout(producer.consumer(), [person, address]).awaitTermination()
    assert [len(replica.table.state.commits) for replica in (person, address)] == [1, 1]
    assert plain_rows(address.read()) == [(1, "a", at(0))]


def test_fanout_reads_source_once_and_reuses_compressed_batch(
    spark, producer, path, parsed_files
):
    tables, ids = ("person", "address"), range(200)
    replicas = [
        Replica(spark, f"{path}/{t}", SourceTable("public", t), ROW_SCHEMA)
        for t in tables
    ]
    payloads = [
        make_event(id_, table=t, name=t, note="x" * 2_000)
        for t in tables
        for id_ in ids
    ]
    producer.send(*payloads)
    query = start_fanout(producer.consumer(), replicas)
    query.awaitTermination()
    for table, replica in zip(tables, replicas):
        assert sorted(plain_rows(replica.read())) == [
            (id_, table, at(0)) for id_ in ids
        ]
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        payloads
    )
    assert 0 < sum(parsed_files.values()) < sum(map(len, payloads)) / 10
    assert not any(file.exists() for file in parsed_files)


def test_joined_table_reads_source_once_and_reuses_compressed_batch(
    spark, producer, path, parsed_files
):
    address_schema = StructType().add("id", LongType()).add("person_id", LongType())
    addresses = Replica(
        spark, f"{path}/addresses", SourceTable("public", "address"), address_schema
    )
    persons = Replica(spark, f"{path}/persons", PERSON, ROW_SCHEMA)
    joined = JoinedTable(addresses, persons, "person_id", f"{path}/joined")
    ids, note = range(200), "x" * 2_000
    payloads = [make_event(id_, name="p", note=note) for id_ in ids]
    payloads += [
        make_event(id_, table="address", person_id=id_, note=note) for id_ in ids
    ]
    producer.send(*payloads)
    query = joined.start(producer.consumer())
    query.awaitTermination()
    assert sorted(plain_rows(joined.read())) == [(id_, id_, True, "p") for id_ in ids]
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        payloads
    )
    assert 0 < sum(parsed_files.values()) < sum(map(len, payloads)) / 10
    assert not any(file.exists() for file in parsed_files)


def test_failed_batch_cleans_up_temporary_files(spark, producer, path, parsed_files):
    fixed_replica = Replica(spark, f"{path}/plain", PERSON, ROW_SCHEMA)
    evolving_replica = EvolvingReplica(spark, f"{path}/evolving", PERSON)
    fixed_replica.table.audit = lambda _: 1 / 0
    producer.send(make_event(1, name="p"))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        start_fanout(
            producer.consumer(), [fixed_replica, evolving_replica]
        ).awaitTermination()
    assert plain_rows(evolving_replica.read()) == [(1, "p", at(0))]
    assert parsed_files and not any(file.exists() for file in parsed_files)


def test_replica_schema_evolution_persists_across_restarts(spark, producer, path):
    decimal_event = make_event(2, price=0, Upper=1, tags=[1]).replace(
        b'"price": 0', b'"price": 12.50'
    )
    for payload in (make_event(1, changed_at="noon"), decimal_event):
        producer.send(payload)
        replica = EvolvingReplica(spark, path, PERSON)
        start_replication(
            producer.consumer(), replica, ReplicationMode.CHANGES
        ).awaitTermination()
    assert replica.read().columns == [
        "id",
        "changed_at",
        "price",
        "tags",
        "_changed_at",
    ]
    assert read_table_rows(spark, path, "id", "changed_at", "price", "tags") == [
        (1, "noon", None, None),
        (2, None, "12.50", None),
    ]


def test_replica_handles_very_wide_records(spark, path):
    wide_record = {f"c{i}": str(i) for i in range(2_100)}
    replica = EvolvingReplica(spark, path, PERSON, buckets=1)
    replica.apply(
        records(
            spark, [make_event(1, **wide_record), make_event(2, c7="behind")]
        ).coalesce(1)
    )
    actual = plain_rows(replica.read().select("id", "c7", "c2099"))
    assert sorted(actual) == [(1, "7", "2099"), (2, "behind", None)]


def test_database_replica_discovers_tables_and_recovers_from_crash(
    spark, producer, path, crash_after_next_commit
):
    selection = Selection([TablePattern("public", "%")], [TablePattern("", "tmp%")])
    database = DatabaseReplica(spark, path, selection, ROW_SCHEMA, buckets=2)
    existing_df = create_dataframe(spark, [(1, "old"), (2, "old")], ROW_SCHEMA)

    def start_query():
        extracts = dict.fromkeys([PERSON, SourceTable("public", "tmp")], existing_df)
        return database.start(
            producer.consumer(), ReplicationMode.EXISTING_AND_CHANGES, extracts
        )

    new_source = SourceTable("public", "../new")
    producer.send(
        make_event(1, "delete"),
        make_event(5, "insert", table="../new"),
        make_event(6, table="tmp2"),
    )
    crash_after_next_commit(database.replica(new_source).table.path, start_query)
    start_query().awaitTermination()
    assert sorted(plain_rows(database.statistics())) == [
        (*new_source, 0, 1, 0, 0),
        (*PERSON, 2, 0, 0, 1),
    ]
    assert [
        plain_rows(database.replica(source).read()) for source in database.tables()
    ] == [
        [(5, None, at(0))],
        [(2, "old", None)],
    ]
    assert len([*Path(path).glob("table-*")]) == 2


def test_parent_changes_propagate_to_existing_child_rows(
    spark, producer, path, crash_after_next_commit
):
    address_schema = StructType().add("id", LongType()).add("person_id", IntegerType())
    addresses = Replica(
        spark, f"{path}/a", SourceTable("public", "address"), address_schema, buckets=2
    )
    persons = Replica(spark, f"{path}/p", PERSON, ROW_SCHEMA, buckets=2)
    joined = JoinedTable(addresses, persons, "person_id", f"{path}/joined", buckets=4)

    def start_query():
        return joined.start(
            producer.consumer(),
            create_dataframe(spark, [(1, "a"), (2, "b")], ROW_SCHEMA),
        )

    parent_ids = {10: 1, 11: 2, 12: 3, 13: None, 14: 1, 15: 1}
    producer.send(
        *(
            make_event(id_, table="address", person_id=parent_id)
            for id_, parent_id in parent_ids.items()
        )
    )
    start_query().awaitTermination()
    assert joined.read().filter("parent_live").count() == 4
    producer.send(
        *(
            make_event(1, name="renamed"),
            make_event(2, "delete"),
            make_event(3, "insert", name="new"),
        ),
        *(
            make_event(14, "delete", 1, "address"),
            make_event(15, "update", 1, "address", person_id=3),
        ),
        make_event(10, "update", -1, "address", person_id=2),
    )
    crash_after_next_commit(addresses.table.path, start_query)
    start_query().awaitTermination()
    assert sorted(plain_rows(joined.read())) == [
        (10, 1, True, "renamed"),
        (11, 2, False, None),
        (12, 3, True, "new"),
        (13, None, False, None),
        (15, 3, True, "new"),
    ]


def test_repair_writes_only_mismatches_and_is_superseded_by_newer_changes(spark, path):
    replica = Replica(spark, path, PERSON, ROW_SCHEMA, buckets=2)
    changes = [make_event(id_, minute=5, name="a") for id_ in (1, 2, 3)] + [
        make_event(4, "delete", 5)
    ]
    replica.apply(records(spark, changes))
    extract_df = create_dataframe(
        spark, [(1, "a"), (2, None), (4, "back"), (5, "new")], ROW_SCHEMA
    )
    report_df = validate_replica(path, extract_df, f"{path}-report", repair=True)
    assert sorted(plain_rows(report_df)) == [
        (2, "differing", None, "a"),
        (3, "extra", None, "a"),
        (4, "missing", "back", None),
        (5, "missing", "new", None),
    ]
    replica.apply(
        records(
            spark,
            [
                make_event(2, minute=6, name="later"),
                make_event(3, minute=4, name="late"),
            ],
        )
    )
    actual = read_table_rows(spark, path, "id", "name", "_version_no")
    assert actual == [(1, "a", 1), (2, "later", 3), (4, "back", 2), (5, "new", 2)]


def test_window_aggregation_is_idempotent_on_batch_replay(
    spark, producer, path, crash_after_next_commit
):
    def start_query():
        aggregations = {"changes": count("*")}
        return event_time.start_window_aggregation(
            producer.consumer(), path, [], aggregations, HOUR
        )

    producer.send(
        make_event(1, minute=59), make_event(1, minute=60), make_event(1, minute=10**7)
    )
    crash_after_next_commit(path, start_query)
    producer.send(
        make_event(2, minute=0), make_event(2, minute=-1), arrival_minute=24 * 60
    )
    start_query().awaitTermination()
    assert read_table_rows(spark, path, "window_start", "changes") == [
        (at(0), 2),
        (at(60), 1),
    ]


def test_dedup_removes_duplicates_across_batch_replay(
    spark, producer, path, crash_after_next_commit
):
    def start_query():
        return event_time.start_dedup(producer.consumer(), path)

    producer.send(make_event(1), make_event(1))
    crash_after_next_commit(path, start_query)
    producer.send(make_event(1), make_event(1) + b" ", make_event(2))
    start_query().awaitTermination()
    assert read_table_rows(spark, path, "id") == [(1,), (1,), (2,)]


def test_sessions_merge_on_late_event_and_are_evicted_from_state_when_closed(
    spark, producer, path
):
    gap, week_minutes = 10 * MINUTE, 7 * 24 * 60
    batches = [
        ([0, 20, 30.001], 60),
        ([10], 70),
        ([week_minutes], week_minutes),
        ([week_minutes + 1], week_minutes + 1),
    ]
    for event_minutes, arrival_minute in batches:
        producer.send(
            *(make_event(1, minute=minute) for minute in event_minutes),
            arrival_minute=arrival_minute,
        )
        event_time.start_sessionization(
            producer.consumer(), path, gap
        ).awaitTermination()
    sessions_df = event_time.read_sessions(producer.consumer(), path, gap)
    assert sorted(row[3:] for row in plain_rows(sessions_df)) == [
        (at(0), at(20), 3),
        (at(30.001), at(30.001), 1),
        (at(week_minutes), at(week_minutes + 1), 2),
    ]
    assert spark.read.parquet(path).count() == 2


@pytest.mark.parametrize("failing", ["target", "target-log"])
def test_partially_written_batch_is_logged_once(
    spark, producer, path, monkeypatch, failing
):
    def start_query():
        consumer = producer.consumer()
        return monitoring.start_upsert_with_batch_log(
            consumer, path, f"{path}-log", RULES
        )

    def publish_or_fail(table, state, original_publish=KeyedTable.publish):
        if table.path.endswith(failing) and state.commits:
            raise ConnectionError
        original_publish(table, state)

    producer.send(make_event(1, name="a"), make_event(1, name="b"), b"")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "publish", publish_or_fail)
        start_query().awaitTermination()
    for payloads in ([make_event(1, name="c"), make_event(2, name="a")], [b""]):
        producer.send(*payloads)
        start_query().awaitTermination()
    log_columns = (
        "batch_id",
        "record_count",
        "accepted_count",
        "id_count",
        "new_id_count",
    )
    log_rows = read_table_rows(spark, f"{path}-log", *log_columns)
    assert log_rows == [(0, 3, 2, 1, 1), (1, 2, 2, 2, 1), (2, 1, 0, 0, 0)]


def test_summary_feed_resumes_from_consumed_version_without_checkpoint(
    spark, tmp_path, path
):
    def make_commit_df(*rows):
        return create_dataframe(
            spark, rows, "id int, team string, _version_no bigint, _op string"
        )

    feed = RecordStream(spark, str(tmp_path / "feed"), schema=make_commit_df().schema)
    mirror = open_mirror(
        spark, path, ("id",), make_commit_df().select("id", "team").schema
    )
    summary = IncrementalSummary(mirror, f"{path}-totals", {"team": col("team")})
    initial_df = make_commit_df(
        (1, "a", 5, "insert"), (2, "a", 5, "insert"), (3, "c", 5, "insert")
    )
    for version, commit_df in (
        (5, initial_df),
        (9, make_commit_df((1, "b", 9, "update"), (3, None, 9, "delete"))),
    ):
        commit_df.write.parquet(feed.path, mode="append")
        consumer = Consumer(
            feed, str(tmp_path / f"checkpoint-{version}"), trigger=AVAILABLE_NOW_TRIGGER
        )
        start_summary_feed(consumer, summary).awaitTermination()
        assert summary.consumed_version == version
    assert sorted(plain_rows(summary.read())) == [("a", 1), ("b", 1)]


def test_incremental_summary_fully_retracts_deleted_values(spark, path):
    def make_amounts_df(*rows):
        return create_dataframe(spark, rows, "id int, team string, amount double")

    source = KeyedTable.create(
        spark, path, TableSpec(keys=("id",)), make_amounts_df().schema
    )

    def refresh_summary() -> list[tuple]:
        group_by = {"team": col("team")}
        summary = IncrementalSummary(
            source, f"{path}-totals", group_by, sums=["amount"]
        )
        summary.refresh()
        assert summary.consumed_version == source.version
        return plain_rows(summary.read())

    extreme_rows = [
        (2, None, math.nan),
        (3, None, 1e300),
        (4, None, 3e17),
        (5, "b", -math.inf),
    ]
    source.upsert(make_amounts_df((1, None, 0.1), *extreme_rows))
    assert_same_rows(
        refresh_summary(), [(None, 4, 4, math.nan), ("b", 1, 1, -math.inf)]
    )
    source.delete(make_amounts_df(*extreme_rows))
    source.upsert(make_amounts_df((3, "c", None)))
    assert set(refresh_summary()) == {(None, 1, 1, 0.1), ("c", 1, 0, None)}
    source.overwrite(make_amounts_df((9, "d", 2.0)))
    assert refresh_summary() == [("d", 1, 1, 2.0)]

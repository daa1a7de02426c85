"""Tests for transaction summaries and graph traversal on edge cases the generated tables lack."""

from __future__ import annotations

import re
from random import Random

from tests.comparing import get_physical_plan, plain_rows
from tests.events import START, at, make_event, records
from tidetable.functions.times import MINUTE
from tidetable.operators.envelope import flatten_envelope, is_delete, read_changes
from tidetable.operators.graph import connected_components
from tidetable.operators.skew import salted_join
from tidetable.reports.transactions import (
    find_replay_groups,
    rollback_impact,
    transaction_summary,
)
from tidetable.sources.literal import create_dataframe


def changes(spark, payloads):
    return flatten_envelope(read_changes(records(spark, payloads)))


def summarize_changes(spark, rows):
    """Summarize flattened change rows whose last two values are minute offsets from ``START``."""
    schema = """transaction_id bigint, schema_name string, table_name string, id bigint,
        operation string, data binary, event_time timestamp, arrival_ts timestamp"""
    timestamped_rows = [
        (
            *row[:-2],
            *(
                None if minute is None else START + minute * MINUTE
                for minute in row[-2:]
            ),
        )
        for row in rows
    ]
    return sorted(
        plain_rows(
            transaction_summary(create_dataframe(spark, timestamped_rows, schema))
        )
    )


def test_summary_shuffles_changes_once_then_only_partial_aggregates(spark):
    summary_df = transaction_summary(
        changes(spark, [make_event(id_, transaction=1) for id_ in range(9)])
    )
    plan = re.sub(r"#\d+L?", "", get_physical_plan(summary_df, "simple"))
    assert re.findall(r"Exchange \w+\((.*), \d+\)", plan) == [
        "transaction_id",
        "transaction_id, schema_name, table_name, id",
    ]
    assert "partial_count" in plan.split("Exchange")[1]


def test_summary_deduplicates_changes_keeping_earliest_arrival(spark):
    # The payloads are placeholders; only equality between them matters.
    rows = [
        (1, "public", "person", 7, "update", b"a", 1, 90),
        (1, "public", "person", 7, "update", b"b", 1, 20),
        (1, "public", "person", 7, "update", b"a", 1, 10),
        (1, "public", "person", 7, "update", b"a", 1, 10),
        (1, "public", "person", 7, "delete", b"c", 3, 15),
        (1, "public", "person", 7, "delete", b"c", 3, 80),
        (1, "public", "person", 8, "insert", b"d", 0, 5),
        (1, "public", "Person", 7, "update", b"e", 2, 5),
        (1, "staging", "person", 7, "update", b"f", 2, 5),
        (2, "public", "person", 7, "update", b"g", 4, 6),
    ]
    assert summarize_changes(spark, rows) == [
        (1, 6, 1, 3, 4, at(0), at(3), at(20)),
        (2, 1, 0, 1, 1, at(4), at(4), at(6)),
    ]


def test_summary_handles_nulls_and_empty_input(spark):
    # Synthetic rows with nulls that would not occur in a parsed stream.
    rows = [
        (None, "public", "person", 7, "update", b"a", 1, 2),
        (1, "public", "person", 7, "update", b"b", 1, None),
        (1, "public", "person", 7, "update", b"b", 1, 5),
        (2, "public", "person", None, "delete", b"c", 1, 2),
        (2, "public", None, 7, "update", b"d", 1, 2),
        (3, "public", "person", 7, None, None, None, None),
        (4, "public", "person", 7, "update", None, 1, 2),
        (4, "public", "person", 7, "update", None, 2, 3),
        (4, "public", "person", 7, "delete", None, 2, 3),
        (4, "public", "person", 7, "update", b"", 2, 4),
    ]
    assert summarize_changes(spark, rows * 2) == [
        (1, 1, 0, 1, 1, at(1), at(1), at(5)),
        (2, 2, 1, 2, 0, at(1), at(1), at(2)),
        (3, 1, 0, 1, 1, None, None, None),
        (4, 4, 1, 1, 1, at(1), at(2), at(4)),
    ]
    assert summarize_changes(spark, []) == []


def test_connected_components_handles_long_chains_stars_and_cycles(spark, tmp_path):
    cycle_nodes = Random(5).sample(range(10_000, 11_000), 1000)
    subgraphs = [
        [(node, node + 1) for node in range(2000)],
        list(zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1])),
        [(-1, leaf) for leaf in range(-900, -1)] * 2,
        [(2**63 - 1, -(2**63))],
    ]
    edges_df = create_dataframe(
        spark, [(5555, 5555), *sum(subgraphs, [])], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in plain_rows(connected_components(edges_df, str(tmp_path))):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)


def test_transactions_linked_by_shared_keys_form_one_replay_group(spark):
    chained_events = [
        make_event(i + offset, transaction=100 - i)
        for i in range(60)
        for offset in (0, 1)
    ]
    unrelated_events = [
        make_event(0, table="address", transaction=7),
        make_event(0, transaction=None),
    ]
    groups = plain_rows(
        find_replay_groups(changes(spark, chained_events + unrelated_events))
    )
    assert sorted(groups) == [
        (7, 7, 1),
        *((txn_id, 41, 60) for txn_id in range(41, 101)),
    ]


def test_rollback_impact_follows_dependencies_back_in_time_and_through_cycles(spark):
    payloads = [
        make_event(1, "delete", minute=10, transaction=1),
        make_event(1, minute=10, transaction=2),
        make_event(1, minute=5, transaction=3),
        make_event(1, minute=11, transaction=4),
        # Transaction 4 also changed key 2, long before the delete being rolled back.
        make_event(2, minute=0, transaction=4),
        make_event(2, minute=1, transaction=5),
        make_event(2, minute=2, transaction=1),
        # Transaction 6 changes key 3 both before and after 7 does, creating a dependency cycle.
        make_event(3, minute=8, transaction=5),
        make_event(3, minute=6, transaction=6),
        make_event(3, minute=9, transaction=6),
        make_event(3, minute=7, transaction=7),
    ]
    depths = dict(plain_rows(rollback_impact(changes(spark, payloads), is_delete())))
    assert depths == {1: 0, 4: 1, 5: 2, 6: 3, 7: 4}


def test_rollback_impact_joins_fewer_rows_each_iteration(spark, monkeypatch):
    join_input_counts = []

    def counting_join(df, lookup_df, keys, how, *args):
        if how == "left":
            join_input_counts.append(df.count())
        return salted_join(df, lookup_df, keys, how, *args)

    monkeypatch.setattr("tidetable.reports.transactions.salted_join", counting_join)
    chained_events = [
        make_event(
            txn_id + offset,
            "update" if txn_id else "delete",
            minute=txn_id,
            transaction=txn_id,
        )
        for txn_id in range(4)
        for offset in (0, 1)
    ]
    unrelated_events = [
        make_event(txn_id, transaction=txn_id) for txn_id in range(100, 200)
    ]
    depths = dict(
        plain_rows(
            rollback_impact(
                changes(spark, chained_events + unrelated_events), is_delete()
            )
        )
    )
    assert depths == {txn_id: txn_id for txn_id in range(4)}
    assert join_input_counts == [6, 5, 3, 1]

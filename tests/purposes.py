"""Validation checks for built-in queries whose expected results can't be expressed in SQL.

Each check takes the query's result rows and a DuckDB connection over its input. It validates the
rows against a brute-force result, a lossless round trip, or the query's accuracy guarantee.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean, linear_regression

from tests.comparing import assert_same_rows
from tidetable.plans.sql_terms import CHANGES, RECORDS_CTE, member_snapshot


def _fetch_all(db, query: str) -> list[tuple]:
    return db.sql(query).fetchall()


def _is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def _changes_by_key(db) -> dict[tuple, list[tuple]]:
    changes_by_key = defaultdict(list)
    columns = "transaction_id, event_time, operation, schema_name, table_name, id"
    for change in _fetch_all(
        db, f"WITH {CHANGES} SELECT DISTINCT {columns} FROM transacted"
    ):
        changes_by_key[change[3:]].append(change[:3])
    return changes_by_key


def composite_key_load(rows, db):
    columns = (
        "l_orderkey, l_linenumber, l_shipdate, l_partkey, l_quantity, l_extendedprice"
    )
    candidates = _fetch_all(
        db,
        f"""SELECT {columns} FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
        QUALIFY l_shipdate IS NOT DISTINCT FROM
            max(l_shipdate) OVER (PARTITION BY l_orderkey, l_linenumber)""",
    )
    assert set(rows) <= set(candidates)
    assert sorted(row[:2] for row in rows) == sorted({row[:2] for row in candidates})


def source_full_load(rows, db):
    assert_same_rows(
        [row[:-1] for row in rows], _fetch_all(db, "SELECT * FROM person_source")
    )
    range_ids = [row[-1] for row in sorted(rows, key=lambda row: row[0])]
    assert range_ids == sorted(range_ids) and set(range_ids) <= set(range(8))
    if len(rows) >= 100:
        assert max(Counter(range_ids).values()) <= 1.2 * len(rows) / 8


def resize_files(rows, db):
    daily_stats_query = f"""WITH {RECORDS_CTE} SELECT arrival_ts::DATE, count(*), count(DISTINCT seq),
        sum(octet_length(data))::BIGINT FROM records GROUP BY 1"""
    assert_same_rows([row[:4] for row in rows], _fetch_all(db, daily_stats_query))
    for _, row_count, _, _, file_count, max_file_rows in rows:
        assert row_count / file_count <= max_file_rows <= 10_000
        assert file_count <= 2 * math.ceil(row_count / 10_000)


def cluster_table(rows, db):
    members = _fetch_all(
        db, f"SELECT id, name, age, salary, pincode FROM {member_snapshot()}"
    )
    assert_same_rows([row[:-1] for row in rows], members)
    keys_by_file = defaultdict(list)
    for _, _, age, _, pincode, file_no in rows:
        keys_by_file[file_no].append(
            [-math.inf if value is None else value for value in (pincode, age)]
        )
    assert sorted(keys_by_file) == list(range(len(keys_by_file)))
    assert all(
        max(keys_by_file[prev_file]) <= min(keys_by_file[next_file])
        for prev_file, next_file in pairwise(sorted(keys_by_file))
    )
    assert len(keys_by_file) >= 2 or len(rows) < 100


def transaction_apply_groups(rows, db):
    group_by_txn = {}
    for changes in _changes_by_key(db).values():
        connected_groups = {
            id(g): g for g in (group_by_txn.setdefault(c[0], {c[0]}) for c in changes)
        }.values()
        largest_group, *other_groups = sorted(connected_groups, key=len, reverse=True)
        for group in other_groups:
            largest_group |= group
            group_by_txn.update(dict.fromkeys(group, largest_group))
    distinct_groups = {id(group): group for group in group_by_txn.values()}.values()
    groups_with_ids = [(min(group), group) for group in distinct_groups]
    assert_same_rows(
        rows,
        [
            (txn, group_id, len(group))
            for group_id, group in groups_with_ids
            for txn in group
        ],
    )


def rollback_impact(rows, db):
    changes_by_key = _changes_by_key(db)
    window_start = datetime(2025, 3, 11, 14)
    frontier = {
        txn
        for changes in changes_by_key.values()
        for txn, event_time, operation in changes
        if operation == "delete"
        and window_start <= event_time < window_start + timedelta(hours=1)
    }
    depth_by_txn, depth = {}, 0
    while frontier:
        depth_by_txn.update(dict.fromkeys(frontier, depth))
        depth += 1
        frontier = {
            downstream_txn
            for changes in changes_by_key.values()
            for upstream_txn, upstream_time, _ in changes
            if upstream_txn in frontier
            for downstream_txn, event_time, _ in changes
            if event_time > upstream_time and downstream_txn not in depth_by_txn
        }
    assert_same_rows(rows, depth_by_txn.items())


def approx_changed_keys(rows, db):
    exact = _fetch_all(
        db,
        f"""WITH {CHANGES} SELECT schema_name, table_name, arrival_ts::DATE AS day, count(*),
        count(DISTINCT id) FROM changes GROUP BY schema_name, table_name, ROLLUP (day)""",
    )
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in exact])
    distinct_key_counts = {row[:3]: row[4] for row in exact}
    assert all(
        _is_count_within_tolerance(row[4], distinct_key_counts[row[:3]]) for row in rows
    )


def approx_lag_percentiles(rows, db):
    query = f"""WITH {CHANGES}
        SELECT shard_id, arrival_ts::DATE, list(lag_us ORDER BY lag_us) FROM changes GROUP BY ALL"""
    lags_by_group = {(shard, day): lags for shard, day, lags in _fetch_all(db, query)}
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in lags_by_group.items()
    )
    for shard, day, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for probability, lag in zip((0.5, 0.95, 0.99), estimates):
            lower_rank, upper_rank = (
                bisect_fn(lags_by_group[shard, day], lag)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def approx_hot_keys(rows, db):
    shard_key_pairs = _fetch_all(
        db, "SELECT shard_id, partition_key FROM stream_records"
    )
    key_counts = Counter(shard_key_pairs)
    shard_counts = Counter(shard for shard, _ in shard_key_pairs)
    key_fractions = {
        pair: count / shard_counts[pair[0]] for pair, count in key_counts.items()
    }
    assert {pair for pair, fraction in key_fractions.items() if fraction >= 0.02} <= {
        row[:2] for row in rows
    }
    for shard, key, shard_records, estimate in rows:
        assert (
            key_fractions[shard, key] >= 0.01 and shard_records == shard_counts[shard]
        )
        assert abs(estimate - key_counts[shard, key]) <= 0.005 * shard_records


def approx_column_profile(rows, db):
    assert sorted(row[0] for row in rows) == ["age", "id", "name", "pincode", "salary"]
    for column, row_count, null_count, approx_distinct, median in rows:
        median_literal = "NULL" if median is None else f"'{median!r}'::DOUBLE"
        (
            (total_count, non_null_count, exact, below_count, equal_count, above_count),
        ) = _fetch_all(
            db,
            f"""SELECT count(*), count({column}), count(DISTINCT {column}),
            count(*) FILTER ({column} < {median_literal}), count(*) FILTER ({column} = {median_literal}),
            count(*) FILTER ({column} > {median_literal}) FROM {member_snapshot()}""",
        )
        assert (row_count, null_count) == (
            total_count,
            total_count - non_null_count,
        ) and _is_count_within_tolerance(approx_distinct, exact)
        if column in ("id", "name") or not non_null_count:
            assert median is None
        else:
            assert (
                equal_count and max(below_count, above_count) <= 0.51 * non_null_count
            )


def shard_load_forecast(rows, db):
    hours = [
        datetime(2025, 3, 1) + timedelta(hours=offset) for offset in range(14 * 24)
    ]
    train_hours = hours[:288]
    forecast_hours = hours[288:]
    counts = Counter(
        _fetch_all(
            db,
            f"WITH {RECORDS_CTE} SELECT shard_id, date_trunc('hour', arrival_ts) FROM records",
        )
    )
    shards = {shard for shard, hour in counts if hour in train_hours}
    actual = [
        (shard, hour, counts[shard, hour])
        for shard in shards
        for hour in forecast_hours
    ]
    assert_same_rows([row[:3] for row in rows], actual)
    assert all(0 <= row[3] < math.inf for row in rows)
    forecast_error = sum(abs(row[3] - row[2]) for row in rows)
    hourly_mean_error = sum(
        abs(
            fmean(
                counts[shard, train_hour] for train_hour in train_hours[hour.hour :: 24]
            )
            - count
        )
        for shard, hour, count in actual
    )
    assert forecast_error <= 1.1 * hourly_mean_error


def salary_backfill_model(rows, db):
    split_query = f"""SELECT id, age, salary, CASE WHEN isfinite(salary) IS NOT TRUE THEN 'fill'
        WHEN id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END
        FROM {member_snapshot()} WHERE age IS NOT NULL"""
    assert_same_rows([row[:4] for row in rows], _fetch_all(db, split_query))
    train_rows, test_rows = (
        [row for row in rows if row[3] == split] for split in ("train", "test")
    )
    if not train_rows:
        assert all(row[4] is None for row in rows)
        return
    assert all(math.isfinite(row[4]) for row in rows)
    assert len({(row[1], row[4]) for row in rows}) == len({row[1] for row in rows})
    slope, intercept = linear_regression(
        [row[1] for row in train_rows], [row[2] for row in train_rows]
    )
    model_error = math.hypot(*(row[4] - row[2] for row in test_rows))
    assert model_error <= 1.1 * math.hypot(
        *(intercept + slope * row[1] - row[2] for row in test_rows)
    )

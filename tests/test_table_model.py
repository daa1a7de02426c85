"""Model-based tests that check random table writes and maintenance against an in-memory dict."""

from __future__ import annotations

from functools import reduce
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, plain_rows
from tidetable import Conflict, KeyedTable, Merge, TableSpec
from tidetable.sources.literal import create_dataframe
from tidetable.table import upkeep

BATCH_SCHEMA = "id int, rank int, zone int, seq int, _op string"
OPERATIONS = [
    *["upsert"] * 4,
    "delete",
    "insert",
    "overwrite",
    "restore",
    "compact",
    "compact",
    "cluster",
    "resize",
    "expire",
    "erase",
]


def get_rank(row: tuple) -> int:
    return -1 if row[1] is None else row[1]


class TableModel:
    """A table and its expected contents at each version: ``id -> (id, rank, zone, seq, op)``."""

    def __init__(self, table: KeyedTable, seed: int) -> None:
        self.table, self.random = table, Random(seed)
        self.versions: dict[int, dict[int, tuple]] = {}
        self.entries: dict[int, tuple] = {}

    def batch(self, ids, operations=("put",)) -> list[tuple]:
        choice = self.random.choice
        return [
            (
                id_,
                choice([None, 0, 1, 2]),
                choice([None, *range(6)]),
                seq,
                choice(operations),
            )
            for seq, id_ in enumerate(ids)
        ]

    def frame(self, rows: list[tuple]) -> DataFrame:
        return create_dataframe(self.table.spark, rows, BATCH_SCHEMA).coalesce(2)

    def merge(self, rows: list[tuple]) -> None:
        latest_by_id = {
            row[0]: row for row in sorted(rows, key=lambda row: (get_rank(row), row[3]))
        }
        for id_, row in latest_by_id.items():
            is_stale = get_rank(row) < get_rank(self.entries.get(id_, row))
            if not (is_stale and self.table.spec.conflict is Conflict.ORDERING):
                self.entries[id_] = row

    def overwrite(self) -> None:
        rows = self.batch(self.random.choices(range(12), k=14))
        self.table.overwrite(self.frame(rows))
        self.entries = {}
        self.merge(rows)

    def upsert(self) -> None:
        rows = self.batch(self.random.choices(range(12), k=4), ("put", "put", "delete"))
        self.table.upsert(self.frame(rows))
        self.merge(rows)

    def insert(self) -> None:
        rows = self.batch([100 + self.table.version])
        self.table.insert(self.frame(rows).drop("seq"))
        self.merge(rows)

    def delete(self) -> None:
        ids = self.random.choices(range(12), k=3)
        self.table.delete(self.frame(self.batch(ids)))
        for id_ in self.entries.keys() & ids:
            self.entries[id_] = (*self.entries[id_][:4], "delete")

    def restore(self) -> None:
        version = self.some_version()
        self.table.restore(version)
        self.entries = dict(self.versions[version])

    def compact(self) -> None:
        upkeep.compact(self.table, self.some_version())

    def cluster(self) -> None:
        upkeep.cluster(self.table, ["rank"])

    def resize(self) -> None:
        upkeep.resize_files(self.table, 2)

    def expire(self) -> None:
        min_version = self.some_version()
        assert upkeep.expire_history(self.table, min_version) == []
        self.versions = {
            v: rows for v, rows in self.versions.items() if v >= min_version
        }

    def erase(self) -> None:
        ids = self.random.sample(range(12), 2)
        assert upkeep.erase_keys(self.table, self.frame(self.batch(ids))) == []
        assert (
            upkeep.read_all_stored_rows(self.table)
            .filter(col("id").isin(ids))
            .isEmpty()
        )
        for entries in (self.entries, *self.versions.values()):
            for id_ in ids:
                entries.pop(id_, None)

    def some_version(self) -> int:
        return self.random.choice([*self.versions])

    def live_rows(self, version: int) -> list[tuple]:
        return [
            row[:3] for row in self.versions[version].values() if row[4] != "delete"
        ]


def check_random_run(spark, path: str, spec: TableSpec, seed: int) -> None:
    model = TableModel(KeyedTable.create(spark, path, spec), seed)
    for operation in [
        "overwrite",
        *model.random.sample(OPERATIONS, len(OPERATIONS)),
        "upsert",
    ]:
        getattr(model, operation)()
        model.versions[model.table.version] = dict(model.entries)

    table = KeyedTable(spark, path)
    expected = [
        (version, *row)
        for version in model.versions
        for row in model.live_rows(version)
    ]
    for read_version in (table.read, table.history().state):
        snapshots = (
            read_version(v).select(lit(v), "id", "rank", "zone") for v in model.versions
        )
        assert_same_rows(plain_rows(reduce(DataFrame.union, snapshots)), expected)
    table.register(f"random_run_{seed}")
    registered_df = spark.table(f"random_run_{seed}").select("id", "rank", "zone")
    assert_same_rows(plain_rows(registered_df), model.live_rows(table.version))


@pytest.mark.parametrize(
    ("seed", "conflict", "merge", "partition_by"),
    [
        (1, Conflict.ARRIVAL, Merge.ON_READ, ()),
        (2, Conflict.ARRIVAL, Merge.ON_WRITE, ("zone",)),
        (3, Conflict.ORDERING, Merge.ON_READ, ("zone",)),
        (4, Conflict.ORDERING, Merge.ON_WRITE, ()),
    ],
)
def test_every_version_matches_model(
    spark, tmp_path, seed, conflict, merge, partition_by
):
    spec = TableSpec(("id",), ("rank",), ("seq",), partition_by, conflict, merge)
    check_random_run(spark, str(tmp_path), spec, seed)

"""Database sources that split each table into key ranges for parallel reads."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from tidetable.filesystem import Folder
from tidetable.functions.sql_text import identifier
from tidetable.operators.envelope import SourceTable
from tidetable.operators.skew import sample_by_hash

logger = logging.getLogger(__name__)

DEFAULT_NUM_RANGES = 8
# Sampling this many keys per range balances the range sizes to within a few percent.
KEYS_PER_RANGE = 500


@dataclass(frozen=True)
class KeyRanges:
    """Disjoint ranges of an integer column that together cover every value.

    ``bounds`` are inclusive upper bounds in ascending order; the last range has no upper bound.
    Nulls belong to the first range.
    """

    column: str
    bounds: Sequence[int]

    def number(self) -> Column:
        """Return the zero-based index of each row's range."""
        cases = "".join(
            f" WHEN {identifier(self.column)} <= {bound:d}L THEN {index}"
            for index, bound in enumerate(self.bounds)
        )
        return expr(
            f"CASE WHEN {identifier(self.column)} IS NULL THEN 0{cases} ELSE {len(self.bounds)} END"
        )

    def predicates(self) -> list[str]:
        """Return one standard SQL predicate per range."""
        column = _quote_identifier(self.column)
        if not self.bounds:
            return ["1 = 1"]
        return [
            f"{column} <= {self.bounds[0]:d} OR {column} IS NULL",
            *(
                f"{column} > {lo:d} AND {column} <= {hi:d}"
                for lo, hi in pairwise(self.bounds)
            ),
            f"{column} > {self.bounds[-1]:d}",
        ]


class Database(Protocol):
    """The source database interface used by extract jobs."""

    def tables(self) -> list[SourceTable]:
        """List the available tables."""

    def count(self, table: SourceTable) -> int:
        """Return the table's row count."""

    def key_ranges(self, table: SourceTable, column: str, num_ranges: int) -> KeyRanges:
        """Return up to ``num_ranges`` ranges with similar row counts, for any key spacing."""

    def read(self, table: SourceTable, ranges: KeyRanges | None = None) -> DataFrame:
        """Read a full table. Sources that need ranges for parallelism compute them if omitted."""


@dataclass(frozen=True)
class ParquetDatabase:
    """A database dump stored as ``<folder>/<table>.parquet``, limited to ``table_names`` if set."""

    spark: SparkSession
    folder: str
    schema_name: str = "public"
    table_names: Sequence[str] = ()

    def tables(self) -> list[SourceTable]:
        names = self.table_names or [
            name.removesuffix(".parquet")
            for name in Folder(self.spark, self.folder).names()
            if name.endswith(".parquet")
        ]
        return [SourceTable(self.schema_name, name) for name in names]

    def count(self, table: SourceTable) -> int:
        return self.read(table).count()

    def key_ranges(self, table: SourceTable, column: str, num_ranges: int) -> KeyRanges:
        # Spark's percentile functions convert to double, which loses precision for very large keys.
        non_null_df = self.read(table).dropna(subset=column)
        sample_df = sample_by_hash(non_null_df, [column], num_ranges * KEYS_PER_RANGE)
        keys = sorted(row[0] for row in sample_df.collect())
        bounds = {
            keys[(len(keys) * i - 1) // num_ranges]
            for i in range(1, num_ranges + 1)
            if keys
        }
        return KeyRanges(column, sorted(bounds)[:-1])

    def read(self, table: SourceTable, ranges: KeyRanges | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table.table_name}.parquet")


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. Row count and range bound queries are pushed down to the database."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000

    def tables(self) -> list[SourceTable]:
        tables_df = self._query(
            "SELECT table_schema, table_name FROM information_schema.tables"
            " WHERE table_type = 'BASE TABLE'"
        )
        return sorted(SourceTable(*row) for row in tables_df.collect())

    def count(self, table: SourceTable) -> int:
        return int(
            self._query(
                f"SELECT COUNT(*) AS n FROM {_quote_identifier(*table)}"
            ).first()[0]
        )

    def key_ranges(self, table: SourceTable, column: str, num_ranges: int) -> KeyRanges:
        key = _quote_identifier(column)
        ntile_sql = (
            f"SELECT {key}, NTILE({num_ranges:d}) OVER (ORDER BY {key}) AS tile"
            f" FROM {_quote_identifier(*table)} WHERE {key} IS NOT NULL"
        )
        bounds = self._query(
            f"SELECT MAX({key}) AS bound FROM ({ntile_sql}) tiles GROUP BY tile"
        )
        return KeyRanges(column, sorted({int(row[0]) for row in bounds.collect()})[:-1])

    def read(self, table: SourceTable, ranges: KeyRanges | None = None) -> DataFrame:
        if ranges is None:
            df = self._read(_quote_identifier(*table), None)
            integer_columns = [
                f.name for f in df.schema if isinstance(f.dataType, IntegralType)
            ]
            if not integer_columns:
                logger.warning(
                    "%s has no integer column, and is read over one connection", table
                )
                return df
            ranges = self.key_ranges(table, integer_columns[0], DEFAULT_NUM_RANGES)
        return self._read(_quote_identifier(*table), ranges.predicates())

    def _query(self, sql: str) -> DataFrame:
        return self._read(f"({sql}) answer", None)

    def _read(self, relation: str, predicates: list[str] | None) -> DataFrame:
        properties = {"fetchsize": str(self.fetch_size), **self.properties}
        reader = self.spark.read
        return reader.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)

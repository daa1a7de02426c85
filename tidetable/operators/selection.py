"""Include and exclude rules for schema and table names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidetable.operators.envelope import SourceTable


@dataclass(frozen=True)
class TablePattern:
    """Case-sensitive patterns matching full schema and table names, with ``%`` as a wildcard.

    A blank schema pattern matches any schema, including null.
    """

    schema: str
    table: str

    @classmethod
    def parse(cls, text: str) -> TablePattern:
        """Parse ``schema.table``, or an unqualified ``table`` that matches any schema."""
        return cls(*text.split(".", 1)) if "." in text else cls("", text)

    def matches(self, source: SourceTable) -> bool:
        """Return whether the pattern matches the given source table."""
        return all(
            re.match(regex, getattr(source, name)) for name, regex in self._regexes()
        )

    def condition(self) -> Column:
        """Build a predicate that matches an event's source table and never evaluates to null."""
        is_match = lit(True)
        for name, regex in self._regexes():
            is_match &= col(name).rlike(regex).eqNullSafe(True)
        return is_match

    def _regexes(self) -> list[tuple[str, str]]:
        patterns = [("table_name", self.table)]
        if self.schema.strip():
            patterns.append(("schema_name", self.schema))
        return [
            (name, r"(?s)\A" + ".*".join(map(re.escape, pattern.split("%"))) + "(?!.)")
            for name, pattern in patterns
        ]


@dataclass(frozen=True)
class Selection:
    """A filter for tables that match at least one include pattern and no exclude pattern."""

    include: Sequence[TablePattern]
    exclude: Sequence[TablePattern] = ()

    def selects(self, source: SourceTable) -> bool:
        """Return whether the given source table is selected."""
        return any(pattern.matches(source) for pattern in self.include) and not any(
            pattern.matches(source) for pattern in self.exclude
        )


def select_tables(events: DataFrame, selection: Selection) -> DataFrame:
    """Filter events to the selected source tables."""

    def matches_any(patterns: Sequence[TablePattern]) -> Column:
        return reduce(or_, (pattern.condition() for pattern in patterns), lit(False))

    return events.filter(
        matches_any(selection.include) & ~matches_any(selection.exclude)
    )

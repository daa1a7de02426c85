"""Helpers for declaring CLI jobs, and options shared between jobs."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidetable.operators.envelope import SourceTable
from tidetable.operators.selection import TablePattern
from tidetable.table import Merge

Arguments = argparse.Namespace
JobHandler = Callable[[SparkSession, Arguments], DataFrame | None]
Option = tuple[str, dict]


class Job(NamedTuple):
    """A CLI subcommand. The result of ``run`` is printed, and its docstring is the help text."""

    name: str
    run: JobHandler
    options: Sequence[Option]


class IncompleteJobError(Exception):
    """Raised when a job's remaining work requires manual action."""


def job(name: str, *options: Option) -> Callable[[JobHandler], Job]:
    """Return a decorator that turns a function into a CLI subcommand."""
    return lambda handler: Job(name, handler, options)


def make_option(flag: str, text: str, **kwargs) -> Option:
    """Define an option with help ``text``; ``kwargs`` are passed to ``add_argument``."""
    return flag, {"help": text, **kwargs}


def needs(flag: str, text: str, **kwargs) -> Option:
    """Define a required option."""
    return make_option(flag, text, required=True, **kwargs)


def make_list_option(flag: str, text: str, **kwargs) -> Option:
    """Define an option that takes one or more values and defaults to an empty list."""
    return make_option(flag, text, nargs="+", default=[], **kwargs)


def pair(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


TABLE = needs("--table", "path of the keyed table")
OUTPUT = needs("--output", "folder to write to")
KEYS = make_option("--keys", "record key columns", nargs="+", default=["id"])
ORDER_BY = make_list_option("--order-by", "columns that rank the rows of a key")
NAME = make_option("--name", "catalog name, such as lake.staff")
SOURCE = needs("--source", "schema.table", type=SourceTable.parse)
SELECTION_OPTIONS = (
    needs("--include", "[schema.]table patterns", nargs="+", type=TablePattern.parse),
    make_list_option("--exclude", "[schema.]table patterns", type=TablePattern.parse),
)
KEEP_VERSIONS = make_option(
    "--keep-versions", "let all but this many versions expire", type=int
)
LAYOUT_OPTIONS = (
    make_list_option("--partition-by", "partition columns"),
    make_list_option(
        "--key-partitions",
        "partition columns computed from the key, as name=SQL",
        type=pair,
    ),
    make_option(
        "--merge", "when changes are merged", choices=Merge, default=Merge.AUTOMATIC
    ),
    KEEP_VERSIONS,
)

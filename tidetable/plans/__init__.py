"""Built-in queries that run the library's jobs against a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or run streams
use a new directory under ``spark.checkpoint.dir`` and read their result back from it.

A constant ending in ``_SQL`` next to a query holds the equivalent DuckDB SQL. It is an
independent reference implementation, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if [*inspect.signature(function).parameters] == ["spark", "data_dir"]:
                queries[name] = function
    return queries

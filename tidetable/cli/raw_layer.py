"""Commands that ingest databases and CSV files into the data lake and run predefined queries."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidetable.cli.options import (
    KEYS,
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
from tidetable.jobs import extract
from tidetable.jobs.crawl import crawl
from tidetable.jobs.csv_ingest import CsvIngest
from tidetable.operators.envelope import SourceTable
from tidetable.operators.selection import Selection
from tidetable.plans import get_queries
from tidetable.scratch import materialize
from tidetable.sources.csv_files import read_lines
from tidetable.sources.database import (
    DEFAULT_NUM_RANGES,
    Database,
    JdbcDatabase,
    ParquetDatabase,
)

_DATABASE = (
    needs("--database", "JDBC URL, or a folder of <table>.parquet"),
    make_option(
        "--properties", "JSON file of JDBC properties, such as the login", type=Path
    ),
    make_list_option(
        "--split",
        "integer columns to read in ranges, as schema.table=column",
        type=pair,
    ),
    make_option(
        "--ranges",
        "parallel ranges per split table",
        type=int,
        default=DEFAULT_NUM_RANGES,
    ),
)


@job("migrate", *_DATABASE, OUTPUT, *SELECTION_OPTIONS)
def _migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a one-time full load of the selected database tables."""
    selection = Selection(args.include, args.exclude)
    return extract.migrate(
        spark,
        _build_database(spark, args),
        selection,
        args.output,
        _parse_split_columns(args),
        args.ranges,
    )


@job("extract-csv", *_DATABASE, SOURCE, OUTPUT)
def _extract_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract a database table to CSV files."""
    database = _build_database(spark, args)
    split_column = _parse_split_columns(args).get(args.source)
    key_ranges = split_column and database.key_ranges(
        args.source, split_column, args.ranges
    )
    return extract.extract_to_csv(database.read(args.source, key_ranges), args.output)


@job(
    "crawl",
    needs("--files", "folder with one subfolder of CSV files per table"),
    needs("--catalog-database", "database to register the tables in"),
    OUTPUT,
)
def _crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the schema of each folder of CSV files and register it as a table."""
    return crawl(
        materialize(read_lines(spark, args.files)), args.catalog_database, args.output
    )


@job(
    "ingest-csv",
    needs("--files", "folder that CSV files are dropped into"),
    needs(
        "--columns", "as name=string|bigint|double|boolean|date", nargs="+", type=pair
    ),
    KEYS,
    ORDER_BY,
    TABLE,
    needs("--quarantine", "path of the table of rejected lines"),
    NAME,
)
def _ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Upsert rows from unprocessed CSV files and quarantine invalid lines."""
    targets = (args.table, args.quarantine, args.name)
    ingest = CsvIngest(spark, dict(args.columns), args.keys, args.order_by, *targets)
    ingest.run_on_folder(args.files)


@job(
    "query",
    make_option("--name", "leave out to list them"),
    make_option("--data", "folder of tables"),
)
def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined query, or list the available queries with their descriptions."""
    queries = get_queries()
    if args.name:
        return queries[args.name](spark, args.data)
    for name, query in queries.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return None


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    if not args.database.startswith("jdbc:"):
        return ParquetDatabase(spark, args.database)
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return JdbcDatabase(spark, args.database, properties)


def _parse_split_columns(args: Arguments) -> dict[SourceTable, str]:
    return {SourceTable.parse(table): column for table, column in args.split}

"""Commands for keyed tables. Tables are accessed by path, so no metastore is required."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tidetable.cli.options import (
    KEYS,
    LAYOUT_OPTIONS,
    NAME,
    ORDER_BY,
    OUTPUT,
    TABLE,
    Arguments,
    IncompleteJobError,
    job,
    needs,
    pair,
    make_list_option,
    make_option,
)
from tidetable.jobs import extract, sql, tables
from tidetable.jobs.validation import validate_replica
from tidetable.sources.files import read_parquet
from tidetable.table import Conflict, KeyedTable, TableSpec, upkeep

_BATCH_SCHEMA = make_option(
    "--batch-schema", "the batch's columns, if not those of its files"
)
_CSV = make_option("--csv", "export to this folder, replacing an earlier export")
_VERSIONS = (
    needs("--begin", "the earlier version", type=int),
    make_option("--end", "the later version, by default the latest", type=int),
)


@job(
    "load",
    needs("--batch", "Parquet rows to load"),
    _BATCH_SCHEMA,
    TABLE,
    needs("--name", "catalog name, such as lake.staff"),
    KEYS,
    ORDER_BY,
    make_list_option("--tiebreak", "batch columns that settle ties"),
    *LAYOUT_OPTIONS,
    make_option(
        "--conflict",
        "which row of a key stays",
        choices=Conflict,
        default=Conflict.ARRIVAL,
    ),
    make_option("--bulk", "keep all rows that share a key", action="store_true"),
)
def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create or replace a keyed table from a batch."""
    spec = TableSpec(
        keys=args.keys,
        order_by=args.order_by,
        tiebreak=args.tiebreak,
        partition_by=args.partition_by,
        conflict=args.conflict,
        merge=args.merge,
        keep_versions=args.keep_versions,
        key_partitions=dict(args.key_partitions),
    )
    batch_df = read_parquet(spark, args.batch, args.batch_schema)
    return tables.load_table(batch_df, args.table, args.name, spec, args.bulk).read()


@job(
    "upsert",
    TABLE,
    make_option("--batch", "Parquet rows to upsert"),
    _BATCH_SCHEMA,
    make_option("--deletes", "Parquet keys to delete afterwards"),
)
def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Commit a batch of upserts and then a batch of deletes."""
    table = KeyedTable(spark, args.table)
    batch_df = args.batch and read_parquet(spark, args.batch, args.batch_schema)
    tables.upsert_then_delete(
        table, batch_df, args.deletes and read_parquet(spark, args.deletes)
    )
    return table.read()


@job(
    "evolve",
    TABLE,
    needs("--batch", "Parquet rows with the newer schema"),
    _BATCH_SCHEMA,
)
def _evolve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a batch with a newer schema, and report the schema before and after."""
    table = KeyedTable(spark, args.table)
    tables.evolve_table(table, read_parquet(spark, args.batch, args.batch_schema))
    return table.read()


@job(
    "read",
    TABLE,
    make_option("--version", "an earlier version", type=int),
    make_option(
        "--as-of", "an earlier instant, in ISO form", type=datetime.fromisoformat
    ),
    _CSV,
)
def _read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print or export a table snapshot, optionally as of an earlier version or timestamp."""
    table = KeyedTable(spark, args.table)
    snapshot = table.snapshot(
        table.version_at(args.as_of) if args.as_of else args.version
    )
    if args.csv:
        extract.extract_to_csv(
            snapshot.rows().to(snapshot.columns.schema), args.csv, replace=True
        )
    return snapshot.rows()


@job("commits", TABLE)
def _list_commits(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a table's commits."""
    return KeyedTable(spark, args.table).history().commits


@job(
    "committed-on",
    make_option("--table", "the table's path"),
    NAME,
    needs("--date", "yyyy-MM-dd"),
    _CSV,
)
def _committed_on(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print the current rows last committed on a date, given the table's path or name."""
    if bool(args.table) == bool(args.name):
        raise ValueError("give either --table or --name")
    if args.table:
        sql.register_temp_views(spark, {"current_rows": args.table})
    return _maybe_export_csv(
        sql.rows_committed_on(spark, args.name or "current_rows", args.date), args
    )


@job(
    "sql",
    make_list_option("--tables", "keyed tables as name=path", type=pair),
    needs("--text", "the query; it can see _commit_time and _version_no"),
    make_list_option(
        "--parameters", "text for its :name markers, as name=value", type=pair
    ),
    _CSV,
)
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over tables given by their paths, and print or export the result."""
    sql.register_temp_views(spark, dict(args.tables))
    return _maybe_export_csv(sql.run_sql(spark, args.text, dict(args.parameters)), args)


@job("incremental", TABLE, *_VERSIONS, _CSV)
def _incremental(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print or export the latest change for each key written between two versions."""
    end = _resolve_end_version(spark, args)
    return _maybe_export_csv(
        KeyedTable(spark, args.table).history(end).incremental(args.begin, end), args
    )


@job("diff", TABLE, *_VERSIONS, _CSV)
def _diff(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print the schema changes between two versions, and print or export the changed rows."""
    diff = tables.review_changes(
        spark, args.table, args.begin, _resolve_end_version(spark, args)
    )
    for change_type, old_name, old_type, new_name, new_type in diff.columns:
        column_defs = [
            old_name and f"{old_name} {old_type}",
            new_name and f"{new_name} {new_type}",
        ]
        print(f"{change_type}: {' -> '.join(filter(None, column_defs))}")
    return _maybe_export_csv(diff.rows, args)


@job(
    "alter",
    TABLE,
    make_list_option("--rename", "columns as old=new", type=pair),
    make_list_option("--widen", "columns as name=type", type=pair),
    make_list_option("--drop", "columns"),
)
def _alter(spark: SparkSession, args: Arguments) -> None:
    """Rename, widen and drop columns without rewriting any rows."""
    widened_types = {name: DataType.fromDDL(type_ddl) for name, type_ddl in args.widen}
    KeyedTable(spark, args.table).alter(dict(args.rename), widened_types, args.drop)


@job(
    "validate",
    TABLE,
    needs("--extract", "fresh Parquet extract of the source table"),
    OUTPUT,
    make_option(
        "--repair", "make the replica equal to the extract", action="store_true"
    ),
)
def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a source-to-replica reconciliation report, and optionally repair the replica."""
    return validate_replica(
        args.table, read_parquet(spark, args.extract), args.output, args.repair
    )


@job("restore", TABLE, needs("--version", "the version to return to", type=int))
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a table to an earlier version as a new commit."""
    KeyedTable(spark, args.table).restore(args.version)


@job(
    "upkeep",
    TABLE,
    make_option("--compact", "fold pending changes into the base", action="store_true"),
    make_list_option("--cluster-by", "rewrite sorted by these columns"),
    make_option("--rows-per-file", "even out the files to this size", type=int),
    make_option("--expire-before", "give up the versions before this one", type=int),
    make_option("--erase", "Parquet keys to erase from all versions"),
    make_option(
        "--clean",
        "clear away failed writes and superseded folders",
        action="store_true",
    ),
)
def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Run maintenance steps in the order listed, and print folders that need manual deletion."""
    table = KeyedTable(spark, args.table)
    if args.compact:
        upkeep.compact(table)
    if args.cluster_by:
        upkeep.cluster(table, args.cluster_by)
    if args.rows_per_file:
        upkeep.resize_files(table, args.rows_per_file)
    paths_to_delete = set()
    if args.expire_before is not None:
        paths_to_delete.update(upkeep.expire_history(table, args.expire_before))
    if args.erase:
        paths_to_delete.update(
            upkeep.erase_keys(table, read_parquet(spark, args.erase))
        )
    if args.clean:
        paths_to_delete.update(upkeep.clean(table))
    if paths_to_delete:
        print(*sorted(paths_to_delete), sep="\n")
        raise IncompleteJobError(
            f"delete the {len(paths_to_delete)} printed folders, which other runs wrote"
        )


def _resolve_end_version(spark: SparkSession, args: Arguments) -> int:
    return KeyedTable(spark, args.table).version if args.end is None else args.end


def _maybe_export_csv(rows: DataFrame, args: Arguments) -> DataFrame:
    return extract.extract_to_csv(rows, args.csv, replace=True) if args.csv else rows

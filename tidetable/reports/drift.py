"""Schema drift detection across commits, CSV files and payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, map_entries

from tidetable.functions.json_text import get_member_types
from tidetable.operators.envelope import SOURCE_TABLE, parse_envelope
from tidetable.operators.merge import COMMIT_TIME, VERSION
from tidetable.operators.skew import last_preceding, scan_in_order
from tidetable.scratch import materialize
from tidetable.sources.csv_files import get_file_headers


def commit_schema_changes(commits_df: DataFrame) -> DataFrame:
    """Return the columns that each commit added, removed or retyped, based on ``table_columns``."""

    def column_lookup_sql(schema_col: str) -> str:
        return f"get(filter({schema_col}, entry -> entry.col_name = col_name), 0)"

    schemas_df = commits_df.selectExpr(
        VERSION, COMMIT_TIME, "coalesce(table_columns, array()) AS after"
    )
    # Sort only the version numbers, then join the schemas to keep them out of the global sort.
    version_pairs_df = commits_df.selectExpr(
        VERSION, f"lag({VERSION}) OVER (ORDER BY {VERSION}) AS previous"
    )
    previous_schemas_df = schemas_df.selectExpr(
        f"{VERSION} AS previous", "after AS before"
    )
    return (
        schemas_df.join(
            version_pairs_df.join(previous_schemas_df, "previous"), VERSION, "left"
        )
        .withColumn("before", coalesce("before", array()))
        .selectExpr(
            "*", "explode(array_union(before.col_name, after.col_name)) AS col_name"
        )
        .selectExpr(
            "*",
            f"{column_lookup_sql('before')} AS old",
            f"{column_lookup_sql('after')} AS new",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            VERSION,
            "col_name",
            _change_kind_sql("old", "new", "retyped"),
            "old.col_type AS old_type",
            "new.col_type AS new_type",
            COMMIT_TIME,
        )
    )


def header_changes(lines_df: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved between consecutive CSV files in path order."""

    def position_sql(header_col: str) -> str:
        return f"nullif(int(array_position({header_col}, col_name)), 0)"

    headers_df = get_file_headers(lines_df).withColumn(
        "header", coalesce("header", array())
    )
    previous_header = last_preceding(col("header"))
    return (
        scan_in_order(
            materialize(headers_df), ["folder"], ["file_path"], before=previous_header
        )
        .selectExpr("*", "explode(array_union(before, header)) AS col_name")
        .selectExpr(
            "*", f"{position_sql('before')} AS old", f"{position_sql('header')} AS new"
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "file_path",
            "col_name",
            _change_kind_sql("old", "new", "moved"),
            "old AS old_position",
            "new AS new_position",
        )
    )


def profile_payload_fields(
    records_df: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Return event counts and first and last arrival per source table, field and JSON type.

    The ``declared`` column flags fields in the fixed row schema. Rows are deduplicated by ``seq``,
    shuffling only each payload's field names and types rather than its values.
    """
    field_types = get_member_types("record", "data")
    return (
        parse_envelope(records_df, metadata=SOURCE_TABLE)
        .filter("NOT malformed")
        .select(
            "seq", "arrival_ts", *SOURCE_TABLE, map_entries(field_types).alias("fields")
        )
        .distinct()
        .selectExpr("*", "inline_outer(fields) AS (field_name, json_kind)")
        .groupBy(*SOURCE_TABLE, "field_name", "json_kind")
        .agg(
            count("field_name").alias("event_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
        .filter("event_count > 0")
        .withColumn("declared", col("field_name").isin(*declared_fields))
    )


def _change_kind_sql(old_col: str, new_col: str, default_kind: str) -> str:
    return f"""CASE WHEN {old_col} IS NULL THEN 'added' WHEN {new_col} IS NULL THEN 'removed'
                    ELSE '{default_kind}' END AS change_kind"""

"""Data lake ingestion and export: database extracts, CSV exports and CSV landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.jobs.crawl import crawl
from tidetable.jobs.extract import extract_to_csv, full_load, migrate
from tidetable.jobs.sql import register_temp_views, run_sql
from tidetable.operators.envelope import SourceTable
from tidetable.operators.selection import Selection, TablePattern
from tidetable.plans.dataset import MEMBER_VALUES, Dataset, create_scratch_database
from tidetable.plans.sql_terms import CSV_FILES_CTE, member_snapshot
from tidetable.reports.drift import header_changes
from tidetable.scratch import scratch_path
from tidetable.sources.csv_files import filter_by_folder, parse_table
from tidetable.sources.database import ParquetDatabase
from tidetable.table import KeyedTable, TableSpec

SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
MIGRATED_TABLES = Selection(
    [TablePattern("public", "%")], exclude=[TablePattern("", "supp%")]
)
EXTRACT_RANGES = 8
PROFILE_COLUMNS = {
    "name": "string",
    "age": "bigint",
    "city": "string",
    "salary": "double",
    "pincode": "bigint",
}
QUESTION_REPORT = """
    SELECT question, gender, count(*) AS form_count, count(DISTINCT person_id) AS person_count,
        sum(fee) AS fee_total
    FROM survey_forms LEFT JOIN person_source ON id = person_id
    LATERAL VIEW explode(array_distinct(array_compact(questions))) AS question
    GROUP BY question, gender"""


def database_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-time migration of the sales database and return statistics per copied table."""
    database = ParquetDatabase(spark, data_dir, "public", SALES_TABLES)
    stats_df = migrate(
        spark, database, MIGRATED_TABLES, scratch_path(spark, "migrated")
    )
    return stats_df.drop("schema_name")


DATABASE_MIGRATION_JOB_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, row_count, column_count, key_count,
        row_count * column_count - filled_cells AS null_cells
    FROM (SELECT count(*) AS row_count, count(DISTINCT #1) AS key_count FROM {table})
    POSITIONAL JOIN (
        SELECT count(*)::INTEGER AS column_count, sum(value)::BIGINT AS filled_cells
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON *))"""
    for table in ("region", "nation", "customer", "part", "orders", "lineitem")
)


def source_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the person table in parallel by id range, tagging each row with its range."""
    database = ParquetDatabase(spark, data_dir)
    source = SourceTable("public", "person_source")
    table = full_load(
        database, source, scratch_path(spark, "extract"), "id", EXTRACT_RANGES
    )
    return table.read().select(*table.schema.names)


def database_to_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forms to the raw layer as CSV, with questions as one string, and read them back."""
    forms_df = Dataset(spark, data_dir).table("survey_forms")
    return extract_to_csv(forms_df, scratch_path(spark, "raw-forms"))


DATABASE_TO_CSV_JOB_SQL = """
SELECT form_id, person_id, title,
    CASE WHEN questions IS NOT NULL
        THEN coalesce(list_aggregate(questions, 'string_agg', ','), '') END AS questions,
    fee, make_timestamp(epoch_us(submitted_at)) AS submitted_at
FROM survey_forms"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current members to CSV, overwriting any previous export, and read them back."""
    members_df = Dataset(spark, data_dir).members().state().select("id", *MEMBER_VALUES)
    return extract_to_csv(members_df, scratch_path(spark, "export"), replace=True)


CSV_EXPORT_SQL = f"SELECT id, name, age, salary, pincode FROM {member_snapshot()}"


def processed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forms by question and gender with SQL over two path-based tables; export to CSV."""
    dataset, paths = Dataset(spark, data_dir), {}
    for name, key in (("survey_forms", "form_id"), ("person_source", "id")):
        paths[name] = scratch_path(spark, name)
        KeyedTable.create(spark, paths[name], TableSpec(keys=(key,))).bulk_insert(
            dataset.table(name)
        )
    register_temp_views(spark, paths)
    report_df = run_sql(spark, QUESTION_REPORT, {})
    return extract_to_csv(report_df, scratch_path(spark, "processed"), replace=True)


PROCESSED_LAYER_JOB_SQL = """
SELECT question, gender, count(*) AS form_count, count(DISTINCT person_id) AS person_count,
    sum(fee)::DECIMAL(19, 2) AS fee_total
FROM (SELECT person_id, fee, unnest(list_distinct(questions)) AS question FROM survey_forms)
LEFT JOIN person_source ON id = person_id GROUP BY ALL"""


def csv_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each CSV folder into a catalog table and return the inferred columns and types."""
    lines_df = Dataset(spark, data_dir).table("csv_lines")
    schemas_df = crawl(
        lines_df, create_scratch_database(spark), scratch_path(spark, "crawled")
    )
    return schemas_df.select(
        "folder", "col_name", "col_type", "value_count", "row_count"
    )


CSV_CRAWL_JOB_SQL = rf"""WITH {CSV_FILES_CTE},
cells AS (
    SELECT folder, col_name, fields[list_position(header, col_name)] AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS col_name FROM good_lines)
    UNION ALL SELECT folder, unnest(list_distinct(header)), NULL FROM headers)
SELECT folder, col_name,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(value, '-?\d{{1,18}}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
         WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
         WHEN count(value) = count(TRY_CAST(value AS DATE)) FILTER (
             regexp_full_match(value, '\d{{4}}-\d\d-\d\d') AND value > '0001') THEN 'date'
         ELSE 'string' END AS col_type,
    count(value) AS value_count,
    (SELECT count(*) FROM good_lines WHERE good_lines.folder = cells.folder) AS row_count
FROM cells GROUP BY folder, col_name"""


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile folder as one typed table, aligning files with different headers."""
    lines_df = Dataset(spark, data_dir).table("csv_lines")
    return parse_table(filter_by_folder(lines_df, "profile"), PROFILE_COLUMNS)


CSV_TABLE_SCAN_SQL = rf"""WITH {CSV_FILES_CTE},
texts AS (
    SELECT fields[list_position(header, 'name')] AS name,
        fields[list_position(header, 'age')] AS age,
        fields[list_position(header, 'city')] AS city,
        fields[list_position(header, 'salary')] AS salary,
        fields[list_position(header, 'pincode')] AS pincode
    FROM good_lines WHERE folder = 'profile')
SELECT name, if(regexp_full_match(age, '-?\d{{1,18}}'), age, NULL)::BIGINT AS age, city,
    if(regexp_full_match(salary, '-?\d+(\.\d+)?'), salary, NULL)::DOUBLE AS salary,
    if(regexp_full_match(pincode, '-?\d{{1,18}}'), pincode, NULL)::BIGINT AS pincode
FROM texts"""


def csv_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes between consecutive files in each folder."""
    return header_changes(Dataset(spark, data_dir).table("csv_lines"))


CSV_SCHEMA_CHANGES_SQL = f"""WITH {CSV_FILES_CTE},
pairs AS (
    SELECT file_path, header, lag(header) OVER by_path AS earlier FROM headers
    WINDOW by_path AS (PARTITION BY folder ORDER BY file_path)
    QUALIFY row_number() OVER by_path > 1),
places AS (
    SELECT file_path, col_name, list_position(earlier, col_name) AS old_position,
        list_position(header, col_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(list_concat(earlier, header))) AS col_name FROM pairs))
SELECT file_path, col_name,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed'
         ELSE 'moved' END AS change_kind,
    old_position, new_position
FROM places WHERE old_position IS DISTINCT FROM new_position"""

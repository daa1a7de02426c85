"""Streaming ingestion queries: basic upsert, raw archive, quarantine and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.plans.dataset import PERSON_ROW, Dataset
from tidetable.plans.sql_terms import ENVELOPES_CTE, RECORDS_CTE
from tidetable.scratch import scratch_path
from tidetable.streaming.archive import read_archive, start_archive
from tidetable.streaming.preview import preview_stream
from tidetable.streaming.quarantine import Quarantine
from tidetable.streaming.upsert import UpsertRules, start_upsert
from tidetable.table import KeyedTable

PERSON_RULES = UpsertRules(PERSON_ROW, keys=("id",), order_by=("time_stamp",))


def stream_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming upsert and return the latest complete row per id by ``time_stamp``."""
    path = scratch_path(spark, "persons")
    Dataset(spark, data_dir).run_stream(
        lambda consumer: start_upsert(consumer, path, PERSON_RULES)
    )
    return KeyedTable(spark, path).read().select(*PERSON_ROW.names, "operation")


STREAM_UPSERT_JOB_SQL = f"""WITH {ENVELOPES_CTE}
SELECT id, name, gender, time_stamp, operation FROM upserted"""


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each payload's raw text as JSON and read the archive back."""
    path = scratch_path(spark, "archive")
    Dataset(spark, data_dir).run_stream(lambda consumer: start_archive(consumer, path))
    return read_archive(spark, path)


RAW_ARCHIVE_JOB_SQL = f"WITH {RECORDS_CTE} SELECT record FROM records"


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail upsert validation and return them with rejection reasons."""
    quarantine = Quarantine(scratch_path(spark, "validated"), PERSON_ROW)
    Dataset(spark, data_dir).run_stream(quarantine.start)
    return quarantine.rejected(spark)


REJECT_QUARANTINE_SQL = f"""WITH {ENVELOPES_CTE}
SELECT seq,
    CASE WHEN malformed THEN 'malformed' WHEN record_type = 'control' THEN 'control'
         WHEN id IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'missing_name'
         WHEN gender IS NULL THEN 'missing_gender' ELSE 'missing_time_stamp' END AS reason,
    record
FROM envelopes ANTI JOIN complete USING (seq)"""


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows that pass upsert validation."""
    return preview_stream(Dataset(spark, data_dir).stream(), PERSON_ROW)


STREAM_PREVIEW_SQL = f"""WITH {ENVELOPES_CTE}
SELECT DISTINCT seq, id, name, gender, time_stamp, operation FROM complete ORDER BY seq LIMIT 20"""

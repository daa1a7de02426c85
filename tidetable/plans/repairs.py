"""Delete, rollback and recovery operations on a stored copy of the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidetable.jobs.tables import delete_and_report, recover_deleted
from tidetable.operators.history import LATEST
from tidetable.operators.merge import VERSION
from tidetable.plans.dataset import MEMBER_VALUES, Dataset, output, copy_member_table
from tidetable.plans.sql_terms import COMMITTED_LOG, version_as_of, member_snapshot

LAST_GOOD_DAY = "2025-03-08"
MASS_DELETE_DAY = "2025-03-09"


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete members by key and report each key's outcome and deleted values, if any."""
    dataset = Dataset(spark, data_dir)
    return delete_and_report(
        copy_member_table(dataset.members(), LATEST), dataset.table("staff_deletes")
    )


DELETE_BY_KEY_SQL = f"""
SELECT id, if(op IS NULL, 'not_found', 'deleted') AS outcome, name, age, salary, pincode
FROM (SELECT DISTINCT id FROM staff_deletes WHERE id IS NOT NULL)
LEFT JOIN {member_snapshot()} USING (id)"""


def restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the table to ``LAST_GOOD_DAY`` in a new commit and flag the rewritten rows."""
    history = Dataset(spark, data_dir).members()
    table = copy_member_table(history)
    commit = table.restore(*history.closing_versions(LAST_GOOD_DAY))
    restored_df = table.read().withColumn("rewritten", col(VERSION) == commit.version)
    return output(restored_df, "id", *MEMBER_VALUES, "rewritten", "version_no")


RESTORE_VERSION_SQL = f"""
WITH taken AS (SELECT version_no FROM member_log UNION SELECT version_no FROM member_commits)
SELECT t.id, t.name, t.age, t.salary, t.pincode,
    (t.id, t.name, t.age, t.salary, t.pincode)
        IS DISTINCT FROM (c.id, c.name, c.age, c.salary, c.pincode) AS rewritten,
    if(rewritten, (SELECT max(version_no) + 1 FROM taken), c.version_no) AS version_no
FROM {member_snapshot(version_as_of("20250308"))} AS t LEFT JOIN {member_snapshot()} AS c ON c.id = t.id"""


def recover_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return the rows deleted on ``MASS_DELETE_DAY``."""
    return recover_deleted(
        copy_member_table(Dataset(spark, data_dir).members()), MASS_DELETE_DAY
    )


RECOVER_DELETED_ROWS_SQL = f"""
WITH lost AS (
    SELECT id, version_no AS deleted_version FROM {COMMITTED_LOG}
    QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
        AND op = 'delete' AND commit_time LIKE '20250309%')
SELECT id, name, age, salary, pincode, version_no AS source_version, deleted_version
FROM {COMMITTED_LOG} JOIN lost USING (id) WHERE op <> 'delete'
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)"""

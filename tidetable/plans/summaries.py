"""Summary tables maintained incrementally from source changes, without a full rescan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidetable.plans.dataset import PERSON, Dataset
from tidetable.plans.sql_terms import CHANGES, person_snapshot
from tidetable.scratch import scratch_path
from tidetable.streaming.consumer import Consumer
from tidetable.streaming.replication import CHANGED_AT, Replica, start_fanout
from tidetable.table.summary import IncrementalSummary


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of live person rows by gender, as published after the last micro-batch."""
    data = Dataset(spark, data_dir)
    path = scratch_path(spark, "dashboard")
    extract_df = data.table("person_source").select("id", "gender")
    replica = Replica(spark, f"{path}/persons", PERSON, extract_df.schema)
    summary = IncrementalSummary(
        replica.table,
        f"{path}/counts",
        group_by={"gender": col("gender")},
        counts={"changed_count": col(CHANGED_AT).isNotNull()},
    )

    def start_query(consumer: Consumer) -> StreamingQuery:
        replica.load_extract(extract_df)
        summary.refresh()
        return start_fanout(consumer, [replica], [summary])

    data.run_stream(start_query)
    return summary.read().withColumnRenamed("row_count", "live_count")


STREAM_LIVE_DASHBOARD_SQL = f"""WITH {CHANGES}
SELECT gender, count(*) AS live_count, count(changed_at) AS changed_count
FROM {person_snapshot("person_changes")} GROUP BY gender"""

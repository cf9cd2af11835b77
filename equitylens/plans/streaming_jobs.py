"""Streaming jobs over the stored tables, read as arriving files.

Each job's output table and checkpoint live below the shared folder, keyed by
the input path, so re-running resumes from the checkpoint instead of starting
over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import HR_RECORDS, MODEL_REPLIES
from ..storage import input_tag, output_path
from ..streaming import jobs as st
from .feedback_jobs import PARSE_FEEDBACK_SQL
from .hr_jobs import DROP_DUPLICATES_SQL


def arriving_files(data_dir: str, name: str) -> str:
    """A glob for a table's arriving files: ``<name>.parquet`` itself or ``<name>/*.parquet`` parts.

    The file source watches the folder and picks up every new matching file.
    """
    return f"{data_dir.rstrip('/')}/{name}{{.parquet,/*.parquet}}"


def streaming_feedback_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback replies parsed continuously into an append-only table that survives restarts."""
    base = output_path(spark, "stream_feedback", input_tag(data_dir))
    st.stream_feedback_parse(spark, arriving_files(data_dir, MODEL_REPLIES), f"{base}/table", f"{base}/_checkpoint")
    return st.parsed_rows(spark, f"{base}/table")


def streaming_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest raw extract row per employee, kept by a restartable stream of upserts."""
    base = output_path(spark, "stream_current", input_tag(data_dir))
    st.stream_current_snapshot(spark, arriving_files(data_dir, HR_RECORDS), f"{base}/table", f"{base}/_checkpoint")
    return st.current_rows(spark, f"{base}/table")


STREAMING_FEEDBACK_PARSE_SQL = PARSE_FEEDBACK_SQL

STREAMING_CURRENT_SNAPSHOT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC) AS rn
  FROM ({DROP_DUPLICATES_SQL})) WHERE rn = 1
"""

"""Readers for the workforce tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. Reads are lazy and
columnar, so a job that needs two columns scans two columns and filters reach
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HR_RECORDS = "hr_records"
STAFF_ROSTER = "staff_roster"
POLICY_DOCS = "policy_docs"
PASSAGE_VECTORS = "passage_vectors"
MODEL_REPLIES = "model_replies"
PROMOTION_REVIEWS = "promotion_reviews"
SEARCH_QUERIES = "search_queries"
CITATION_RULES = "citation_rules"
JOB_LADDER = "job_ladder"

# The raw HR extract: every field text, as a CSV export delivers it.
HR_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("state_of_origin", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("job_level", T.StringType()),
        T.StructField("performance_score", T.StringType()),
        T.StructField("tenure_years", T.StringType()),
        T.StructField("exit_status", T.StringType()),
        T.StructField("feedback_text", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

STAFF_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("office", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job_level", T.StringType()),
        T.StructField("years_at_firm", T.LongType()),
    ]
)

MODEL_REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))

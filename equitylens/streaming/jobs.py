"""Structured Streaming jobs over arriving extract files and model replies.

Both jobs keep their progress in a checkpoint folder, so a stopped job resumes
where it left off:

* ``stream_feedback_parse`` parses feedback replies as they arrive and appends
  them to a Parquet table. The file sink commits each micro-batch once, so a
  restart neither loses nor repeats rows.
* ``stream_current_snapshot`` keeps the latest raw row per employee. Each
  micro-batch is reduced to its latest row per employee and stored as a
  partition named by the batch id, so a replayed batch is stored once. The
  current rows are chosen on reading. Late rows are never dropped: a row replaces the stored one
  exactly when its ``exported_at`` is later, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import parse_feedback
from ..sources.current_rows import add_updates
from ..sources.current_rows import current_rows as latest_rows
from ..sources.tables import HR_RECORDS_SCHEMA, MODEL_REPLIES_SCHEMA


def _trigger(every: str | None) -> dict:
    """Keep running, with a batch ``every`` interval, or process what is there and stop."""
    return {"processingTime": every} if every else {"availableNow": True}


def stream_feedback_parse(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """Parse feedback replies arriving as Parquet files under ``source`` into ``target``."""
    reader = spark.readStream.schema(MODEL_REPLIES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parsed = parse_feedback(reader.parquet(source))
    query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**_trigger(every))
        .start(target)
    )
    if wait:
        query.awaitTermination()
    return query


def stream_current_snapshot(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """Maintain the latest raw row per employee from extract files arriving under ``source``."""
    reader = spark.readStream.schema(HR_RECORDS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_updates(batch, table_path, f"{batch_id:09d}")

    query = (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(every))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest raw row per employee of all batches so far (none before the first)."""
    return latest_rows(spark, table_path, HR_RECORDS_SCHEMA)


def parsed_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        "reply_id", "employee_id", "sentiment", "summary", F.col("score").cast("int"), "score_parsed"
    )

"""The latest row per key of a table that only ever gets rows added.

Each set of updates is a Parquet partition of its own. What is current is chosen when the
table is read, so updates may come late, in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.cleaning import latest_per_key
from ..storage import path_exists


def add_updates(updates: DataFrame, path: str, name: str, key: str = "employee_id", order: str = "exported_at") -> None:
    """Store the latest row per key of ``updates`` as the partition ``name``, once: a repeated call changes nothing.

    Partitions are ranked by name where rows are equally late, so names should ascend.
    """
    folder = f"{path}/batch={name}"
    if not path_exists(updates.sparkSession, f"{folder}/_SUCCESS"):
        latest_per_key(updates, key, order).write.mode("overwrite").parquet(folder)


def current_rows(spark: SparkSession, path: str, schema: StructType, key: str = "employee_id", order: str = "exported_at") -> DataFrame:
    """The row with the greatest ``order`` per key; of equally late ones that of the earliest updates. Empty before the first."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields]).add("batch", "string")).parquet(path)
    return latest_per_key(stored, key, order, tie="batch").select(*schema.fieldNames())

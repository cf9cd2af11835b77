"""Distributed global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions in a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted on the order, and each row is stored
    with its partition and its index there. A table of partition sizes (one row
    per partition) then gives every partition its offset. Sizes and rows come from the one stored table:
    two separate range shuffles could draw different boundaries. ``order`` must be
    total, ending in a unique key.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    stored = materialize(ranged, "ordered_rows").withColumns({
        "_part": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    positions = (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("int").alias(name)
    return stored.join(offsets, "_part").select(*df.columns, positions)

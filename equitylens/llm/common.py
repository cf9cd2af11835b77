"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*cols: Column | str) -> Column:
    """A 128-bit key of a row's values, equal exactly for rows that repeat each other."""
    return F.struct(F.xxhash64(*cols, F.lit(1)).alias("a"), F.xxhash64(F.lit(2), *cols).alias("b"))


def text_blocks(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of neighbouring texts that hold about ``chars`` characters, so that work on them has bounded memory."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= chars:
            yield slice(first, i + 1)
            first, held = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))

"""CSV scans and sinks that lose nothing.

Values are quoted, quotes inside values are doubled and white space is never
trimmed. NULL is written as the marker ``\\N`` (as PostgreSQL and MySQL dumps
do), so an empty string stays an empty string: Spark compares every field,
quoted or not, with the NULL marker, so the marker cannot be the empty
string. A value that looks like the marker gets one more backslash, which
reading takes off again. Timestamps keep microseconds and their UTC offset. Reading always
takes a declared schema, never inferring types.

``multiLine`` lets quoted values hold newlines; it makes each file one read
task, so a large table should be written as many files (one per write task),
which keeps reads parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


#: What spreadsheets and data tools write for a missing value.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every text column changed."""
    return df.select(*(change(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes))


def csv_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row, in one folder per value of ``partition_by``."""
    escaped = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    escaped.write.mode("overwrite").options(**_COMMON).option("quoteAll", "true").partitionBy(*partition_by).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = True) -> DataFrame:
    """Read what ``csv_sink`` wrote, with the declared ``schema``."""
    read = spark.read.options(**_COMMON).option("multiLine", "true" if multiline else "false").option("mode", "FAILFAST")
    rows = read.option("emptyValue", "").schema(schema).csv(path)
    return _texts(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 1 << 30)).otherwise(c))


def load_csv(spark: SparkSession, path: str, schema: T.StructType, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read CSV from other tools: values that equal a ``missing`` token exactly become NULL, quoted or not.

    All other text stays as it is, outer white space included. Columns of other types are
    read as text first, so tokens are recognised in them too.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    read = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST").option("emptyValue", "").option("nullValue", "")
    rows = _texts(read.schema(texts).csv(path), lambda c: F.when(~c.isin(*missing), c))
    return rows.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields))

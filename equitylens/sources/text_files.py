"""Whole files of text: one row per UTF-8 file, its contents byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import shared_files
from ..storage import hadoop_fs, path_exists


def text_scan(spark: SparkSession, path: str, id_pattern: str = r"([0-9]+)[^/]*$") -> DataFrame:
    """Read every file below ``path`` whole: ``(doc_id, text)``.

    The binary-file source hands each file over as its exact bytes, so CRLF
    line ends and no-break spaces survive; the id is the first
    run of digits in the file name. A missing path fails the job, naming it.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"policy text input not found: {path}")
    files = spark.read.format("binaryFile").load(path).select("path", F.decode(F.col("content"), "UTF-8").alias("text"))
    files = files.unionByName(spark.createDataFrame([(name, "") for name in _empty_files(spark, path)], "path string, text string"))
    return files.select(F.regexp_extract("path", id_pattern, 1).cast("bigint").alias("doc_id"), "text")


def _empty_files(spark: SparkSession, path: str) -> list[str]:
    """Files without a byte, which Spark's file sources leave out."""
    fs, folder = hadoop_fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(folder) if s.isFile() and not s.getLen() and s.getPath().getName()[0] not in "._"]


def text_sink(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> int:
    """Write each non-null text as the UTF-8 file ``<folder>/<id>.txt`` and return how many there are.

    Tasks write the files straight to the storage that ``folder`` names, so it has to be one that
    all machines share. A file is whole or absent; a repeated task writes the same bytes again.
    """
    cloudpickle.register_pickle_by_value(shared_files)
    file_system, write_file = shared_files.file_system, shared_files.write_file

    def write(batches: Iterator) -> Iterator:
        import pandas as pd

        files, path = file_system(folder)
        for pdf in batches:
            for name, text in zip(pdf["name"], pdf["text"]):
                write_file(files, f"{path}/{name}.txt", text.encode())
            yield pd.DataFrame({"n": [len(pdf)]})

    named = df.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    return named.mapInPandas(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

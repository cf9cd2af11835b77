"""Where jobs keep the tables, models and checkpoints they write.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``; every executor can read it and it outlives any one
executor, so a written table is also a safe place to cut lineage. A session on
one machine may leave it unset: the folder is then picked below its warehouse. On a
cluster that could be a local disk of each machine, so the setting is required there.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "equitylens"

# Version of the on-disk layout of stored tables, models and checkpoints. It is
# part of every output path, so state written by an older layout is never read
# back by newer code (a streaming checkpoint or a table of updates, say).
LAYOUT = "4"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set below the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output table below the shared folder."""
    return "/".join([checkpoint_root(spark), _SUBDIR, f"layout-{LAYOUT}", *parts])


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths.

    Stored state that belongs to one input (a current table, a model) is kept
    under this tag so runs over different inputs never mix.
    """
    return hashlib.sha1("\x00".join(paths).encode()).hexdigest()[:12]


def input_version(spark: SparkSession, path: str) -> str:
    """A tag for the files of a table as they now are: names, sizes and times of change."""
    fs, jpath = hadoop_fs(spark, path)
    files = fs.listFiles(jpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return input_tag(*sorted(found))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for listing."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table below the shared folder and read it back.

    This cuts the lineage for plans that several branches of a job read,
    computing the rows once (a reliable ``checkpoint()`` of an unpersisted
    plan computes them twice). Every call writes a new folder, so a table that
    a lazy DataFrame still reads is never overwritten by a later job. Spark may
    delete the shuffle files of the write as soon as it is done; the session's
    own choice about them holds again afterwards.
    """
    spark = df.sparkSession
    path = output_path(spark, "shared", name, uuid.uuid4().hex)
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, None)
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLE_FILES)
        else:
            spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.parquet(path)

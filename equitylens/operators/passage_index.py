"""A stored index of handbook passages and their vectors, brought up to date by encoding only what is new.

Every edition is written to a folder of its own, so results that still read an earlier one
stay valid. Beside the passages lies a table of the handbooks: a digest of each text, and what
changed since the edition before.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import list_dirs, materialize, path_exists
from .retrieval import chunk_documents, embed_text

PASSAGES = "passage_id bigint, doc_id bigint, org_id bigint, chunk_no int, text string, embedding array<float>, encoder string"
HANDBOOKS = "doc_id bigint, org_id bigint, digest string, change string, passages bigint, new_passages bigint"


def encoder_name(encoder: Pipeline) -> str:
    """A name for an encoder's stages and settings, so that vectors of different encoders never mix."""
    stages = [(type(s).__name__, sorted((p.name, str(v)) for p, v in s.extractParamMap().items() if not str(v).startswith(s.uid))) for s in encoder.getStages()]
    return hashlib.sha1(repr(stages).encode()).hexdigest()[:12]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The passages of a stored edition."""
    return spark.read.schema(PASSAGES).parquet(f"{path}/passages")


def index_handbooks(docs: DataFrame, model: PipelineModel, path: str, earlier: str | None = None, encoder: str = "") -> DataFrame:
    """Write the index of ``docs`` (doc_id, org_id, text) to ``path`` and return what changed since ``earlier``.

    Passages of unchanged handbooks are taken over as they are. Others are cut anew, and each
    different text that the earlier edition doesn't hold is encoded once. Returns one row per handbook of either edition: doc_id,
    org_id, change (added, removed, changed or unchanged), passages, and new_passages, those whose text
    the earlier edition held in no handbook. A NULL text has no passages and equals only NULL.

    ``earlier`` has to come from the same encoder.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "org_id", "text")
    old = spark.read.schema(HANDBOOKS).parquet(f"{earlier}/handbooks").where("change <> 'removed'") if earlier else spark.createDataFrame([], HANDBOOKS)
    held = read_index(spark, earlier) if earlier else spark.createDataFrame([], PASSAGES)
    now = docs.select("doc_id", "org_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.lit(True).alias("_now"))
    was = old.select("doc_id", F.col("org_id").alias("_org"), F.col("digest").alias("_digest"), F.lit(True).alias("_was"))
    change = F.when(F.col("_now").isNull(), "removed").when(F.col("_was").isNull(), "added").when(F.col("digest").eqNullSafe(F.col("_digest")), "unchanged").otherwise("changed")
    books = materialize(now.join(was, "doc_id", "full").select("doc_id", F.coalesce("org_id", "_org").alias("org_id"), "digest", change.alias("change")), "handbook_changes")

    cut = materialize(chunk_documents(docs.join(books.where("change IN ('added', 'changed')"), "doc_id", "left_semi")), "new_handbook_passages")
    known = held.select("text", "embedding").dropDuplicates(["text"]).withColumn("new", F.lit(False))
    unseen = cut.select("text").distinct().join(known, "text", "left_anti")
    vectors = materialize(embed_text(unseen, model).select("text", "embedding", F.lit(True).alias("new")), "new_passage_vectors")
    cut = cut.join(known.unionByName(vectors), "text").select("doc_id", "chunk_no", "text", "embedding", "new")
    kept = held.join(books.where("change = 'unchanged'"), "doc_id", "left_semi").select("doc_id", "chunk_no", "text", "embedding", F.lit(False).alias("new"))
    index = cut.unionByName(kept).join(books.select("doc_id", "org_id"), "doc_id")
    index = index.withColumns({"passage_id": F.xxhash64("doc_id", "chunk_no"), "encoder": F.lit(encoder)})
    index.select("passage_id", "doc_id", "org_id", "chunk_no", "text", "embedding", "encoder", "new").write.mode("overwrite").parquet(f"{path}/passages")

    counts = spark.read.parquet(f"{path}/passages").groupBy("doc_id").agg(F.count("*").alias("passages"), F.count_if("new").alias("new_passages"))
    none = F.lit(0).cast("long")
    report = books.join(counts, "doc_id", "left").withColumns({"passages": F.coalesce("passages", none), "new_passages": F.coalesce("new_passages", none)})
    report.write.mode("overwrite").parquet(f"{path}/handbooks")
    return handbook_changes(spark, path)


def handbook_changes(spark: SparkSession, path: str) -> DataFrame:
    """What changed between a stored edition and the one before it."""
    return spark.read.schema(HANDBOOKS).parquet(f"{path}/handbooks").drop("digest")


def current_index(docs: DataFrame, base: str, version: str, encoder: Pipeline, name: str) -> tuple[DataFrame, PipelineModel]:
    """The passages of the edition ``version`` below ``base`` and the encoder that made their vectors.

    An edition that is there is read as it is. A new one starts from the last, and the first one fits the encoder on all passages.
    """
    spark = docs.sparkSession
    whole = sorted(d for d in list_dirs(spark, base) if path_exists(spark, f"{base}/{d}/handbooks/_SUCCESS"))
    same = [d for d in whole if d.endswith(f"-{version}")]
    saved = f"{base}/encoder"
    if not path_exists(spark, f"{saved}/metadata/_SUCCESS"):
        encoder.fit(materialize(chunk_documents(docs), "passages_to_fit")).write().overwrite().save(saved)
    model = PipelineModel.load(saved)
    if not same:
        same = [f"{int(whole[-1].split('-')[0]) + 1 if whole else 0:09d}-{version}"]
        index_handbooks(docs, model, f"{base}/{same[0]}", f"{base}/{whole[-1]}" if whole else None, name)
    return read_index(spark, f"{base}/{same[-1]}"), model

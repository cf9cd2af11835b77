"""Themes of employee comments: comments that use the same rare words belong together.

Comments become vectors of word counts, in which rare words weigh more, and
k-means by angle groups them, so a long comment and a short one on the same matter are close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import STOP_WORDS
from ..storage import materialize
from .enrich import is_empty_comment

#: Words are counted in so many slots; two words in one slot are alike to the model.
SLOTS = 1 << 15
#: How often k-means starts anew if a theme stays empty or one takes over half of the comments.
STARTS = 6


def comment_words(text: str = "feedback_text", stopwords: Sequence[str] = STOP_WORDS) -> Column:
    """The words of a comment in alphabetical order, repeats included, without stop words."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}+)"), 1)
    return F.array_sort(F.filter(words, lambda w: ~w.isin(*stopwords)))


def with_words(hr: DataFrame, text: str = "feedback_text") -> DataFrame:
    """Employees whose comment says something, with its ``words``."""
    return hr.where(~is_empty_comment(text)).withColumn("words", comment_words(text)).where(F.size("words") > 0)


def fit_themes(comments: DataFrame, k: int = 10, seed: int = 42) -> PipelineModel | None:
    """A model that adds ``cluster`` to comments with ``words``; None if there are no comments.

    It learns from every different comment, weighted by how many employees wrote it. There are ``k`` clusters, or one for each
    different comment if these are fewer. Of several starts, the first without an empty cluster or one with over half
    of the comments is taken, or else the one that comes closest.
    """
    bags = materialize(comments.groupBy("words").agg(F.count("*").cast("double").alias("n")), "different_comments")
    k = min(k, bags.count())
    if not k:
        return None
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=SLOTS)
    rarity = IDF(inputCol="counts", outputCol="weighted").fit(counts.transform(bags)).idf
    # One more for each word, so that a word found everywhere still counts.
    weigh = ElementwiseProduct(inputCol="counts", outputCol="weighted", scalingVec=Vectors.dense(rarity.toArray() + 1))
    vectors = materialize(PipelineModel([counts, weigh]).transform(bags).select("weighted", "n"), "comment_vectors")
    best, best_rank = None, None
    for start in range(STARTS if k > 1 else 1):
        # Spark wants two clusters at least, but finds only one where all comments are alike.
        clusters = KMeans(k=max(2, k), seed=seed + start, featuresCol="weighted", predictionCol="cluster", weightCol="n", distanceMeasure="cosine", maxIter=30).fit(vectors)
        sizes = [r["n"] for r in clusters.transform(vectors).groupBy("cluster").agg(F.sum("n").alias("n")).collect()]  # k rows at most
        rank = (k - len(sizes), max(0.5, max(sizes) / sum(sizes)))
        if best is None or rank < best_rank:
            best, best_rank = clusters, rank
        if rank == (0, 0.5):
            break
    return PipelineModel([counts, weigh, best])


def name_themes(clustered: DataFrame, n: int = 5) -> DataFrame:
    """(cluster, theme, keywords): clusters numbered by size from 0 and named by their most typical words.

    A word is the more typical, the more its share of the cluster's comments exceeds its share of all others.
    """
    sizes = clustered.groupBy("cluster").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).scalar()
    used = clustered.select("cluster", F.explode(F.array_distinct("words")).alias("word")).groupBy("cluster", "word").agg(F.count("*").alias("inside"))
    used = materialize(used, "theme_words")
    everywhere = used.groupBy("word").agg(F.sum("inside").alias("all"))
    outside = F.when(total > F.col("size"), (F.col("all") - F.col("inside")) / (total - F.col("size"))).otherwise(0.0)
    lead = used.join(everywhere, "word").join(F.broadcast(sizes), "cluster").select("cluster", "size", "word", (F.col("inside") / F.col("size") - outside).alias("lead"))
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("lead"), "word"))
    # A cluster without any word of its own is still named, by the word that comes closest.
    top = lead.withColumn("place", place).where(F.col("place") <= n).where((F.col("lead") > 0) | (F.col("place") == 1))
    named = top.groupBy("cluster", "size").agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("keywords"))
    # One row for each cluster is left, so this window is bounded.
    return named.select("cluster", (F.row_number().over(Window.orderBy(F.desc("size"), "keywords", "cluster")) - 1).cast("int").alias("theme"), "keywords")


def apply_themes(comments: DataFrame, model: PipelineModel, names: DataFrame) -> DataFrame:
    """``comments`` (with ``words``) with the theme and keywords of each; also for comments written after the model was fitted."""
    return model.transform(comments).drop("counts", "weighted").join(F.broadcast(names), "cluster").drop("cluster")


def theme_shares(themed: DataFrame) -> DataFrame:
    """Per employer and theme: comments, and the shares of them that leavers and women wrote."""
    share = lambda who: F.count_if(F.coalesce(who, F.lit(False))) / F.count("*")
    return themed.groupBy("org_id", "theme", "keywords").agg(
        F.count("*").alias("comments"), share(F.col("exit_status") == "Exited").alias("leaver_share"), share(F.col("gender") == "Female").alias("female_share")
    )

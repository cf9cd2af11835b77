"""Text quality by a support vector machine on n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents
from .rolling import prefix_sums, slice_hashes

#: Buckets of hashed n-grams, and the lengths of the n-grams in characters.
FEATURES = 1 << 16
GRAMS = (1, 2, 3, 4)
#: The last buckets stand for two, three and four times the same word in a row.
SAME_WORD = (2, 3, 4)
#: Labelled texts of each class that the hinge-loss model is fitted on. The ratios count all of them.
SAMPLED = 2500


def text_features(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, marks for its start and end included."""
    chars = np.frombuffer(f"\x02{text or ''}\x03".encode("utf-32-le", "surrogatepass"), "<u4")
    sums, found = prefix_sums(chars), np.zeros(FEATURES, bool)
    for k in GRAMS:
        start = np.arange(len(chars) - k + 1)
        found[slice_hashes(sums, start, start + k) % np.uint64(FEATURES - len(SAME_WORD))] = True
    words = text.split() if text else []
    repeated = bytes(map(eq, words, words[1:]))
    for place, k in enumerate(SAME_WORD, 1):
        found[-place] = b"\1" * (k - 1) in repeated
    return np.flatnonzero(found)


@dataclass
class QualityModel:
    """Weights of the n-gram indicators, and the sigmoid that turns a margin into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text_features(text)) + self.shift, -30, 30))))


def log_count_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log of how much larger an indicator's smoothed share is among good texts than among bad ones."""
    return np.log((good + 1) / (good + 1).sum()) - np.log((bad + 1) / (bad + 1).sum())


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 5) -> np.ndarray:
    """Dual coordinate descent for a linear model with hinge loss on scaled indicators.

    Each step solves the problem exactly for one text's dual variable, which
    stays between 0 and ``cost``; the weights are kept up to date alongside.
    """
    scaled = [ratios[x] / np.sqrt(max(1, len(x))) for x in rows]
    norms = np.array([x @ x for x in scaled]) + 1e-12
    weights, dual, draw = np.zeros(len(ratios)), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            slope = labels[i] * (weights[rows[i]] @ scaled[i]) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * labels[i] * scaled[i]
                dual[i] = new
    return weights * ratios


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the sigmoid that fits the labels best, by Newton's method."""
    x, at = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        curve = (x * (importance * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x @ (importance * (good - p)) - 1e-3 * at)
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def fit_model(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, share: float) -> QualityModel:
    """Fit on four fifths of the sample and scale the margins on the rest, weighted to the ``share`` of good texts."""
    held = np.arange(len(rows)) % 5 == 0
    if not good.any() or good.all() or len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        return QualityModel(np.zeros(FEATURES), 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    model = QualityModel(fit_hinge([x for x, out in zip(rows, held) if not out], np.where(good[~held], 1, -1), ratios), 1.0, 0.0)
    margins = np.array([model.margin(x) for x, out in zip(rows, held) if out])
    importance = np.where(good[held], share / good[held].mean(), (1 - share) / (1 - good[held].mean()))
    model.slope, model.shift = fit_sigmoid(margins, good[held], importance)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sampled: int = SAMPLED) -> QualityModel:
    """Train on the texts of ``docs`` whose id has a label of 0 or 1 in ``labels``.

    The log-count ratios count every labelled text: each task adds up its own
    texts before the shuffle. The hinge-loss model is fitted on about ``sampled``
    texts of each class, taken by the hash of the id; only their features reach the driver.
    An id with both labels takes the more frequent one, or 1. Null ids and labels teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    known = known.groupBy("id").agg((F.avg("label") >= 0.5).alias("good"))
    sizes = {r["good"]: r["n"] for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    limit = F.when(F.col("good"), sampled / max(1, sizes.get(True, 0))).otherwise(sampled / max(1, sizes.get(False, 0)))
    chosen = (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / F.lit(1 << 30)) < limit
    # Labels grow with the documents, so they are never sent to every executor.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known.withColumn("chosen", chosen).hint("merge"), "id")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, good, chosen in zip(batch["id"], batch["text"], batch["good"], batch["chosen"]):
                found = text_features(text)
                counts[int(good), found] += 1
                if chosen:
                    rows.append((None, None, None, str(doc_id), good, found.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=names)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "n_good": counts[1, seen], "n_bad": counts[0, seen], "id": None, "good": None, "features": None})

    names = ["bucket", "n_good", "n_bad", "id", "good", "features"]
    stored = materialize(texts.select("id", "text", "good", "chosen").mapInPandas(counted, "bucket int, n_good long, n_bad long, id string, good boolean, features binary"), "quality_features")
    counts = np.zeros((2, FEATURES))
    for r in stored.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad")).collect():
        counts[:, r["bucket"]] = r["good"], r["bad"]
    sample = sorted(((r["id"], r["good"], r["features"]) for r in stored.where("id IS NOT NULL").select("id", "good", "features").collect()), key=lambda r: (hash_order(r[0]), r[1], len(r[2])))
    good = np.array([r[1] for r in sample], bool)
    share = sizes.get(True, 0) / max(1, sum(sizes.values()))
    return fit_model([np.frombuffer(r[2], "<i4").astype(np.int64) for r in sample], good, log_count_ratios(*counts), share)


def hash_order(value: str) -> int:
    """A fixed shuffled order of ids."""
    return zlib.crc32(value.encode())


def quality_scores(texts: Column, model: QualityModel) -> Column:
    """Probability that each text is a good one; null and empty texts are scored as empty."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(text) for text in batch], dtype="float64")

    return F.pandas_udf(scored, "double")(texts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_quality(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from equitylens.llm import quality_model

SCHEMA = "doc_id long, text string, good string, bucket int"


def made_up_text(draw: random.Random, good: bool) -> str:
    """Words invented for the test; bad ones shout or carry signs."""
    words = ["".join(draw.choices("aeioutrnsl", k=draw.randrange(1, 9))) for _ in range(draw.randrange(20, 80))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" if draw.random() < 0.5 else w + "##" for w in words)


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(1)
    rows = [(i, made_up_text(draw, i % 4 > 0), "x", 1) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1, 1), (None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    odd = [(500, None, "x", 1), (501, "", "x", 1), (502, "long " * 50000, None, 1), (None, "no id", "x", 1), (0, rows[0][1], "x", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = quality_model.learn_quality(docs, labels, sampled=100)
    out = docs.select("doc_id", quality_model.quality_scores(F.col("text"), model).alias("score")).collect()
    assert len(out) == 405 and all(0 <= r.score <= 1 for r in out)
    assert sum((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in out if r.doc_id and 300 <= r.doc_id < 400) >= 97
    assert len({r.score for r in out if r.doc_id in (500, 501)}) == 1


def test_descent_reaches_the_best_hinge_loss():
    rows, labels = [np.array([0, 1]), np.array([0, 2]), np.array([1]), np.array([2])], np.array([1, -1, 1, -1])
    weights = quality_model.fit_hinge(rows, labels, np.ones(3), epochs=300)
    scaled = np.zeros((4, 3))
    for i, x in enumerate(rows):
        scaled[i, x] = 1 / np.sqrt(len(x))
    loss = lambda w: 0.5 * w @ w + np.maximum(0, 1 - labels * (scaled @ w)).sum()
    draw = np.random.default_rng(0)
    assert all(loss(weights) <= loss(weights + d) + 1e-9 for d in draw.normal(scale=0.05, size=(500, 3)))


def test_without_labels_and_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = quality_model.learn_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= model.score("anything") <= 1
    assert empty.select(quality_model.quality_scores(F.col("text"), model)).collect() == []

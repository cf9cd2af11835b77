from __future__ import annotations

import hashlib
import math
import random

from equitylens.llm import integer_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain(rows, k, rounds, size, scale):
    """The same k-means with distances computed from scratch in Python's own integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1])
    centroids = [v for _, v in sorted(kept, key=name)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            own = [v for (_, v), f in zip(kept, found) if f == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i is None, i or 0, nearest(v)[1], nearest(v)[0]) for i, v in kept)), centroids


def check(spark, rows, k=5, rounds=4, size=6, scale=100):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out, centroids = integer_clusters.cluster_vectors(df, k, rounds, 3, size, scale)
    expected = plain(rows, k, rounds, size, scale)
    assert (sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in out.collect()), centroids) == expected


def test_matches_plain_python(spark):
    """Vectors made up for the test: clouds, many copies of one vector, and odd ones."""
    draw = random.Random(5)
    exact = lambda x: round(x * 64) / 64  # the same as float and as double
    rows = [(i, [exact(draw.gauss(i % 4, 0.4)) for _ in range(6)], "x", 1) for i in range(300)]
    rows += [(1000 + i, [1.0] * 6, "x", 1) for i in range(200)] + [rows[3]] * 3 + [(None, [0.5] * 6, None, None)] * 2
    rows += [(2000, None, "x", 1), (2001, [], "x", 1), (2002, [1.0] * 5, "x", 1), (2003, [1.0] * 5 + [None], "x", 1), (2004, [float("nan")] * 6, "x", 1), (2005, [float("-inf")] * 6, "x", 1)]
    check(spark, rows)


def test_few_vectors_and_none(spark):
    check(spark, [(1, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "x", 1), (2, [-1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "x", 1)])
    check(spark, [(i, [0.25] * 6, "x", 1) for i in range(9)])
    check(spark, [(1, None, "x", 1)])
    out, centroids = integer_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert out.collect() == [] and centroids == [] and out.columns == ["vec_id", "cluster", "distance"]

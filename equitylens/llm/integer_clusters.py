"""Exact k-means on integer vectors that updates dot products instead of computing distances anew.

Every vector keeps its integer dot products with all centroids. When a
centroid moves, only the components that changed are multiplied again, and the
nearest centroid follows from the products and the squared lengths. All sums are exact, so
the result doesn't depend on how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize

#: Components beyond this (after scaling) could overflow a squared distance.
LARGEST = 1 << 26
STATE = "item {id}, vec array<int>, dots array<long>, cluster int, distance long"


def integer_vectors(df: DataFrame, vec_col: str, size: int, scale: int) -> DataFrame:
    """Rows whose vector has ``size`` finite components, each replaced by floor(scale * x) in ``vec``.

    A component beyond LARGEST stops the job, as distances to it could overflow.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = df.where((F.size(vec_col) == size) & ~F.exists(F.col(vec_col), bad))
    whole = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    checked = lambda x: F.when(F.abs(x) <= LARGEST, x.cast("int")).otherwise(F.raise_error(F.lit(f"a vector component exceeds {LARGEST} after scaling")).cast("int"))
    return kept.withColumn("vec", F.transform(vec_col, lambda x: checked(whole(x))))


def _moved(old: np.ndarray, new: np.ndarray):
    """Update the dot products of all vectors for centroids that went from ``old`` to ``new``, and choose the nearest."""
    changes = [(c, np.flatnonzero(d), d[d != 0]) for c, d in enumerate(new - old) if d.any()]
    lengths = (new * new).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, vec, dots = (batch.column(i) for i in range(3))
            v = vec.flatten().to_numpy().reshape(len(vec), -1).astype(np.int64)
            products = dots.flatten().to_numpy(zero_copy_only=False).reshape(len(vec), -1).copy()
            for c, where, change in changes:
                products[:, c] += v[:, where] @ change
            distances = (v * v).sum(axis=1)[:, None] - 2 * products + lengths
            nearest = distances.argmin(axis=1)
            flat = pa.array(products.ravel())
            ends = pa.array(np.arange(0, flat.__len__() + 1, len(new), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [item, vec, pa.ListArray.from_arrays(ends, flat), pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(v)), nearest])],
                ["item", "vec", "dots", "cluster", "distance"],
            )

    return update


def cluster_vectors(df: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024, id_col: str = "vec_id", vec_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """(vectors, centroids): ``id_col``, cluster and squared distance of every vector, and the final centroids.

    The first centroids are the k vectors whose ids have the smallest SHA-256 under
    ``seed``. Every round assigns each vector to the nearest centroid (ties: the smaller
    number) and moves the centroids to the floors of their means; one without vectors
    stays. Then vectors are assigned once more. Rounds end early when no centroid moves.

    Vectors that are null, of another size or not finite throughout are left out. Repeated rows count
    each time. Vectors without an id take part, but only start as centroids when
    there are too few others; equal ids are ordered by their components. With fewer than
    k vectors there are fewer clusters, in an empty table none. Other columns are ignored.

    Products are kept by Spark between rounds. A lost executor's share is
    computed again from the stored integer vectors.
    """
    given = integer_vectors(df, vec_col, size, scale).select(F.col(id_col).alias("item"), "vec")
    vectors = materialize(given, "integer_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("item").cast("string")).cast("binary"), 256)
    start = vectors.orderBy(F.asc_nulls_last(order), "vec").limit(k).collect()
    centroids = np.array([r["vec"] for r in start], np.int64).reshape(-1, size)
    schema = STATE.format(id=vectors.schema["item"].dataType.simpleString())
    state = vectors.select("item", "vec", F.array_repeat(F.lit(0).cast("long"), len(start)).alias("dots"))
    before, kept = np.zeros_like(centroids), None
    try:
        for done in range(rounds + 1 if start else 0):
            new = state.select("item", "vec", "dots").mapInArrow(_moved(before, centroids), schema).persist(StorageLevel.MEMORY_AND_DISK)
            sums = new.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*(F.sum(F.col("vec")[i]) for i in range(size))).alias("sums")).collect()
            if kept is not None:
                kept.unpersist()
            state = kept = new
            before, centroids = centroids, centroids.copy()
            if done < rounds:
                for r in sums:
                    centroids[r["cluster"]] = [s // r["n"] for s in r["sums"]]
            if (before == centroids).all():
                break
        result = state if start else vectors.select("item", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        out = materialize(result.select(F.col("item").alias(id_col), "cluster", "distance"), "vector_clusters")
    finally:
        if kept is not None:
            kept.unpersist()
    return out, centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters, with the inertia of each cluster and of all."""
    vectors, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    total: Column = vectors.agg(F.sum("distance")).scalar()
    sums = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    found = vectors.join(F.broadcast(sums.join(names, "cluster")), "cluster").withColumn("inertia", total)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

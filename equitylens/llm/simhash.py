"""Near-duplicate groups by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents, free_name, row_key
from .components import connected_components

SEED = 42
#: Buckets up to this size are compared inside one task, a block of rows at a time.
COMPARED_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is 1 when it is set in over half of the shingle hashes.

    Texts shorter than one shingle hash as a whole; a text without words is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    first = [0, *(ends[: n - 1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one misses every set of up to ``radius`` bits.

    Every bit gets a non-zero vector of radius + 1 binary digits; the mask of a
    vector v holds the bits whose vectors have an odd product with v. Up to
    ``radius`` vectors can't span the whole space, so some v is orthogonal to
    all of them: its mask leaves those bits out, and two fingerprints that
    differ in them agree under it. There are 2^(radius+1) - 1 masks of about 32 bits.
    """
    many = (1 << (radius + 1)) - 1
    vectors = [1 + bit % many for bit in range(64)]
    masks = (sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, many + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bucket_links(radius: int):
    """For each bucket of fingerprints: links that join all that are connected within it."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                fps = np.unique(np.asarray(members, np.int64))
                root = np.arange(len(fps))
                for at in range(0, len(fps), 256):
                    near = np.bitwise_count((fps[at : at + 256, None] ^ fps[None, :]).view(np.uint64)) <= radius
                    for i, row in enumerate(near, at):
                        met = np.unique(root[row])
                        if len(met) > 1:
                            root[np.isin(root, met)] = met[0]
                out = root != np.arange(len(fps))
                a.append(fps[root[out]])
                b.append(fps[out])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}, dtype="int64")

    return links


def _midpoint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of oversized buckets, in linear work and without pairs.

    Two fingerprints differ in at most ``radius`` bits exactly if some value lies
    within half the radius of one and the rest of it from the other. Every
    fingerprint lists the values around it and is linked to the smallest that lists the same one.
    """
    near, far = radius // 2, radius - radius // 2

    def flips(most: int) -> list[int]:
        out, last = [0], [(0, -1)]
        for _ in range(most):
            last = [(x | 1 << b, b) for x, top in last for b in range(top + 1, 64)]
            out += [x for x, _ in last]
        return [x - (1 << 64) if x >> 63 else x for x in out]

    def around(name: str, most: int) -> DataFrame:
        points = fps.sparkSession.createDataFrame([(x,) for x in flips(most)], "flip long")
        return fps.join(F.broadcast(points)).select(F.col("fp").alias(name), F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))

    if near == far:
        first = around("a", near).groupBy("point").agg(F.min("a").alias("a"), F.count("*").alias("n")).where("n > 1")
        return first.join(around("b", far), "point").where("a <> b").select("a", "b").distinct()
    # An odd radius: a hub for each value, so that only near-far pairs are linked.
    inner = around("a", near).groupBy("point").agg(F.min("a").alias("a"))
    outer = around("b", far).join(inner, "point").where("a <> b").select("a", "b")
    shared = around("b", near).join(inner, "point").where("a <> b").select("a", "b")
    return outer.union(shared).distinct()


def _shared_buckets(fps: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint in each bucket (mask, key) of the covering tables that holds another one too, with the bucket's size n.

    Both sides are shuffled: Spark estimates the exploded rows by the size of ``fps``, a small part of
    theirs, and would send them to every executor through the driver's memory.
    """
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(covering_masks(radius))))
    rows = fps.select("fp", F.explode(tables).alias("t")).select("fp", "t.mask", "t.key")
    sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(sizes.hint("merge"), ["mask", "key"])


def fingerprint_links(fps: DataFrame, radius: int, compared: int = COMPARED_AT_ONCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp: long) within ``radius`` bits.

    Buckets of the covering tables hold fingerprints that agree under a mask.
    Small buckets are compared in one task each; larger ones go by midpoints,
    so no bucket is cut, sampled or expanded into its pairs.
    """
    shared = materialize(_shared_buckets(fps, radius), "simhash_buckets")
    small = shared.where(F.col("n") <= compared).groupBy("mask", "key").agg(F.collect_list("fp").alias("members"))
    links = small.select("members").mapInPandas(_bucket_links(radius), "a long, b long")
    large = shared.where(F.col("n") > compared).select("fp").distinct()
    return links if large.isEmpty() else links.union(_midpoint_links(large, radius))


def _groups(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str, compared: int) -> tuple[DataFrame, DataFrame]:
    """The rows (id, key, fp) and for each distinct fingerprint its group and least id."""
    sketch = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(rows.select("id", row_key(F.col("id"), F.col("text")).alias("key"), sketch("text").alias("fp")), "simhash_fingerprints")
    first = rows.groupBy("fp").agg(F.min("id").alias("least"))
    groups = connected_components(fingerprint_links(first.select("fp"), radius, compared))
    return rows, first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text", compared: int = COMPARED_AT_ONCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    A to Z are lowered, words are runs of anything but ASCII white space, and
    shingles of ``shingle`` words are hashed with XXH64. Fingerprints that
    differ in at most ``radius`` bits are linked; groups are the connected components.

    Returns one row per input row: ``id_col``, fingerprint (16 hexadecimal
    digits), component_id (the smallest id of the group, null if no row of it
    has an id). Null and blank texts have fingerprint zero and are linked like
    any other. Repeated rows stay repeated. An empty table gives an empty
    table; other columns are ignored.
    """
    rows, groups = _groups(docs, shingle, radius, id_col, text_col, compared)
    groups = materialize(groups, "simhash_groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text", compared: int = COMPARED_AT_ONCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns as they are.

    The row with the smallest id stays; rows without an id come last, and a
    hash of the text decides between equal ids. Of repeated rows one stays.
    """
    rows, groups = _groups(docs, shingle, radius, id_col, text_col, compared)
    order = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    # One row of each fingerprint is left before the join, however many copies there are.
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first"))
    kept = firsts.join(groups.select("fp", "component"), "fp").groupBy("component").agg(F.min("first")["key"].alias("kept"))
    key, place = free_name(docs, "row_key"), free_name(docs, "place")
    keyed = docs.withColumn(key, row_key(F.col(id_col), F.col(text_col)))
    keyed = keyed.join(kept, keyed[key] == kept["kept"], "left_semi")
    return keyed.withColumn(place, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(place) == 1).drop(key, place)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    return near_duplicates(documents(spark, data_dir), shingle=4, radius=4)

"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to one node that stands for its component.

    Each round points every node at the neighbour (or itself) whose hash under
    that round's seed is smallest, then replaces both ends of every edge by
    what they point at. Components stay connected and a constant share of the
    nodes vanishes in each round, so the number of rounds grows with the
    logarithm of the longest path. A node with many neighbours costs nothing
    extra: minima are combined before the shuffle. The pointers of every round
    are written to the shared folder and composed from the last to the first.

    Returns (node, component). Loops count as nodes of their own component;
    an empty table gives an empty table. Null ends are ignored.
    """
    edges = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    edges = materialize(edges.where("a IS NOT NULL AND b IS NOT NULL").distinct(), "component_edges")
    pointers: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(pointers))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        ranked = F.struct(F.xxhash64(F.col("near"), seed).alias("h"), F.col("near").alias("n"))
        own = F.struct(F.xxhash64(F.col("node"), seed).alias("h"), F.col("node").alias("n"))
        step = both.groupBy("node").agg(F.min(ranked).alias("best")).select("node", F.least("best", own)["n"].alias("to"))
        step = materialize(step, "component_pointers")
        pointers.append(step)
        ends = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("ta")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("to").alias("tb")), "b")
        edges = materialize(ends.where("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct(), "component_edges")
    if not pointers:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = pointers[-1].select("node", F.col("to").alias("component"))
    for step in reversed(pointers[:-1]):
        later = labels.select(F.col("node").alias("to"), "component")
        labels = step.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return labels

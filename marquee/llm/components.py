"""Connected components of a large graph, without a driver-side union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import store


def _towards_least(edges: DataFrame, starts: str) -> DataFrame:
    """Link the neighbours of every node, and by ``starts`` the node itself, to its least neighbour."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = edges.join(least.hint("merge"), "a")
    if starts == "larger":
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the least node reachable.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours on to its least neighbour, then its smaller ones.  Paths shrink
    by about half each time, so rounds grow with the logarithm of the longest
    path.  Each round is written to the shared folder.  Links with a null end,
    and from a node to itself, are passed over.
    """
    edges = store(links.select("a", "b").where("a <> b"), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _towards_least(both, "larger").where("a <> b").distinct()
        down = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = store(_towards_least(down, "smaller").where("a <> b").distinct(), "links")
        last, state = state, edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == last:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

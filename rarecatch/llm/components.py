"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (``a > b`` in every link)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Links are undirected pairs of longs; repeated links, links to oneself and nulls are fine
    (nulls are ignored). Each round touches every link a constant number of times and is
    written to the shared folder; the number of rounds grows with the logarithm of the longest
    chain. No group's links are gathered in one place: minima are pre-aggregated, and joins on a
    crowded node can be split.
    """
    now = links.select(
        F.greatest(F.col(a), F.col(b)).cast("long").alias("a"), F.least(F.col(a), F.col(b)).cast("long").alias("b")
    )
    now = stored(now.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        now = stored(_small_star(_large_star(now).distinct()).distinct(), "links")


def tree_roots(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, root)`` for every row of ``parents``, which gives each node at most one, smaller parent.

    Every round doubles how far up each node looks, so a tree of depth ``d`` takes about
    ``log2(d)`` rounds, and nodes that have reached their root leave the search.
    """
    now = parents.select(F.col(node).alias("node"), F.col(parent).alias("root"), F.lit(False).alias("done"))
    while True:
        now = stored(now, "roots")
        if now.where("NOT done").isEmpty():
            return now.select("node", "root")
        above = now.select(F.col("node").alias("_node"), F.col("root").alias("_root"), F.col("done").alias("_done"))
        moved = now.where("NOT done").join(above, F.col("root") == F.col("_node"), "left")
        now = now.where("done").unionByName(
            moved.select("node", F.coalesce("_root", "root").alias("root"), F.coalesce("_done", F.lit(True)).alias("done"))
        )

"""Connected components of a graph of long ids, by alternating star steps.

Each step only joins and takes minima, so neither a node with very many links
nor a whole component ever has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest id around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Each edge has a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest id of its component."""
    edges = work.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges-0")
    mark, step = None, 0
    while True:
        # The same edges again mean that every node hangs on its root.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark, step = now, step + 1
        # Only one step's table is read by the next, so the one before it can go.
        edges = work.keep(_small_star(_large_star(edges).distinct()).distinct(), f"edges-{step}")
        work.drop(f"edges-{step - 1}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

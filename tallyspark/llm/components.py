"""Connected components of a graph too large for one machine.

Each round joins every node's neighbours to the smallest node it knows (first those
above it, then those below), which keeps components whole and turns them into stars
around their smallest node after a number of rounds that grows with the logarithm of
the graph.  Links are written to the checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.materialize import materialize


def _above(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _below(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) but the roots, which are the smallest of each component.

    Links of a node to itself and repeated links make no difference; rows with a null are ignored.
    """
    state = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, seen = materialize(state), None
    while True:
        digest = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == seen or digest[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = digest
        state = materialize(_below(_above(state)))

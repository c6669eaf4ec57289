"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.shared import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is its smallest node.

    Each round links every node's neighbours and the node itself to the smallest of them,
    which keeps the graph connected and turns it into stars in a few rounds. Rounds are
    written to the shared folder, so a lost executor costs no more than one of them.
    """
    both = edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    links, before = stage(both.distinct(), "links"), None
    while True:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours move to the smallest one; the node itself does in the same step.
        moved = links.join(least, "a").select(F.col("b").alias("node"), "least").union(least.select(F.col("a").alias("node"), "least"))
        pairs = moved.where("node <> least").distinct()
        pairs = stage(pairs, "links")
        state = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return pairs.select("node", F.col("least").alias("component")).union(pairs.select("least", "least")).distinct()
        before = state
        links = pairs.select(F.col("node").alias("a"), F.col("least").alias("b")).union(pairs.select(F.col("least").alias("a"), F.col("node").alias("b")))

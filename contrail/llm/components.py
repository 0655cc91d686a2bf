"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each pass hangs every node's larger neighbours, and then its smaller ones,
    on the smallest node around it. Distances shrink geometrically, so even long
    chains take few passes, and when nothing changes every component is a star
    around its smallest node. Self-links count as nodes; an empty graph gives no rows.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        outer = saved(outer)
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(inner.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    found = edges.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    return nodes.join(found, nodes["node"] == found["_a"], "left").select("node", F.coalesce("_b", "node").alias("component"))

"""Graph algorithms over the airport network, as iterative DataFrame plans.

The graph is the set of distinct links between airports: it grows with the
number of airports and routes, not with flights. Each iteration is a join
and an aggregation; every few iterations the state is written as a reliable
checkpoint in the shared checkpoint folder, which keeps plans short and
means a lost executor never sends a loop back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_dir

STEPS_PER_CHECKPOINT = 10


def _persist_state(df: DataFrame) -> DataFrame:
    # The state is small next to the flights (nodes or node pairs); a few
    # partitions per core keep each step's tasks from being mostly empty.
    shared_dir(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(parallelism).checkpoint(eager=True)


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct links in both directions, self-links dropped."""
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable from it over undirected links.

    ``edges`` has columns ``src`` and ``dst``. Min-label propagation: in each
    round a node takes the smallest label among its own and its
    neighbours'; rounds stop when no label changes (at most the diameter).
    Returns (node, component).
    """
    links = _persist_state(undirected_links(edges))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    labels = _persist_state(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        best = _persist_state(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        moved = best.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if moved.isEmpty():
            return best.select("node", F.col("label").alias("component"))
        labels = best


def shortest_hops(links: DataFrame) -> DataFrame:
    """Fewest links from every node to every node it can reach, over directed links.

    Breadth-first search from all sources at once: the pairs first reached
    at distance k are joined with the links leaving their far end, and pairs
    already known are removed. Returns (src, dst, hops) with src != dst.
    """
    links = _persist_state(links.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    frontier = _persist_state(links.select("src", "dst", F.lit(1).alias("hops")))
    known = frontier
    k = 1
    while True:
        k += 1
        # Reached pairs are collapsed before the shuffle, so a hub sends each pair once per task.
        reached = (
            frontier.select("src", F.col("dst").alias("via"))
            .join(links.select(F.col("src").alias("via"), "dst"), "via")
            .where(F.col("src") != F.col("dst"))
            .select("src", "dst")
            .distinct()
        )
        fresh = reached.join(known.select("src", "dst"), ["src", "dst"], "left_anti")
        frontier = _persist_state(fresh.select("src", "dst", F.lit(k).alias("hops")))
        if frontier.isEmpty():
            return known
        # Each round adds its own pairs; those of earlier rounds stay where they
        # were written and are only now and then put together.
        known = known.unionByName(frontier)
        if k % STEPS_PER_CHECKPOINT == 0:
            known = _persist_state(known)


def pagerank(weights: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 2000) -> DataFrame:
    """PageRank over weighted directed links; dangling nodes spread their score uniformly.

    ``weights`` has columns ``src``, ``dst`` and a positive weight ``w``.
    Nodes are all ``src`` and ``dst`` values. Dangling nodes (no outgoing
    weight) send their score to a virtual node, which spreads what it holds
    over every node on the next step; every node also links to itself with
    weight 0 so it always gets a row. A step is then one join and one
    aggregation with no global value, so ``STEPS_PER_CHECKPOINT`` steps
    chain into one plan between reliable checkpoints. The one-step lag of
    the dangling mass leaves the fixed point unchanged. Iteration stops
    when the L1 change over a block of steps, divided by
    (1 - damping ** block), falls below ``tol``. Returns (node, score),
    summing to 1.
    """
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = _persist_state(
        weights.select(F.col("src").alias("node")).union(weights.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    dangling = _persist_state(nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti"))
    pool = F.lit(None).cast("string")
    share = _persist_state(
        weights.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
        .unionByName(dangling.select(F.col("node").alias("src"), pool.alias("dst"), F.lit(1.0).alias("p")))
        .unionByName(nodes.select(pool.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p")))
    )
    base = (1.0 - damping) / n
    start_pool = dangling.count() / n
    scores = _persist_state(
        nodes.select("node", F.lit(1.0 / n).alias("score")).unionByName(
            nodes.limit(1).select(pool.alias("node"), F.lit(start_pool).alias("score"))
        )
    )
    block_factor = 1.0 - damping**STEPS_PER_CHECKPOINT
    steps = 0
    while steps < max_iter:
        start = scores
        for _ in range(STEPS_PER_CHECKPOINT):
            inflow = (
                scores.join(share, scores["node"].eqNullSafe(share["src"]))
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            )
            scores = inflow.select(
                "node",
                F.when(F.col("node").isNull(), F.col("inflow"))
                .otherwise(F.lit(base) + F.lit(damping) * F.col("inflow"))
                .alias("score"),
            )
        steps += STEPS_PER_CHECKPOINT
        scores = _persist_state(scores)
        change = (
            scores.join(start.withColumnRenamed("score", "old"), scores["node"].eqNullSafe(start["node"]))
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        if change / block_factor < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} steps")
    return scores.where(F.col("node").isNotNull()).select("node", "score")

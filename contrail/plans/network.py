"""The airport network: connected parts, fewest legs between airports, and PageRank.

Links come from flights after de-duplication, so every iteration works on a
graph the size of the route map, however many flights there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.operators.graph import connected_components, pagerank, shortest_hops
from contrail.plans import sqltext as q
from contrail.sources.tables import read_ontime

STARTS_PER_TASK = 64


def route_network_components(ontime: DataFrame) -> DataFrame:
    """Per airport, its component (smallest code reachable over links in either direction) and size."""
    edges = (
        ontime.select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def fewest_legs_between_airports(ontime: DataFrame) -> DataFrame:
    """Fewest completed-flight links from each airport to each airport reachable from it."""
    links = completed(ontime).select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()
    return shortest_hops(links).select(
        F.col("src").alias("origin"), F.col("dst").alias("dest"), F.col("hops").cast("int").alias("legs")
    )


def airport_pagerank(ontime: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over routes weighted by completed flights."""
    weights = (
        completed(ontime)
        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return pagerank(weights, damping).select(F.col("node").alias("airport"), "score")


def _dependence(links: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """What each airport adds to shortest paths from ``sources``, all levels of legs at once per step.

    Going out, shortest paths are counted level by level; coming back, every airport
    hands its share to those before it in proportion to their paths.
    """
    rows = np.arange(len(sources))
    paths = np.zeros((len(sources), len(links)))
    paths[rows, sources] = 1
    levels = [paths > 0]
    reached, front = levels[0].copy(), paths
    while front.any():
        front = np.where(reached, 0, front @ links)
        paths = paths + front
        levels.append(front > 0)
        reached |= levels[-1]
    share = np.zeros(paths.shape)
    for level, before in zip(levels[:0:-1], levels[-2::-1]):
        handed = np.divide(1 + share, paths, out=np.zeros(paths.shape), where=level)
        share = share + np.where(before, paths * (handed @ links.T), 0)
    share[rows, sources] = 0
    return share.sum(axis=0)


def airport_betweenness(ontime: DataFrame) -> DataFrame:
    """Per airport, the share of shortest connections between other airports that pass through it, summed over all pairs.

    Tasks take a block of starting airports each. They hold the route map, which grows with airports, not with flights.
    """
    spark = ontime.sparkSession
    routes = completed(ontime).select("origin", "dest").distinct().toPandas()
    codes, airports = pd.factorize(pd.concat([routes["origin"], routes["dest"]]), sort=True)
    if not len(airports):
        return spark.createDataFrame([], "airport string, betweenness double")
    links = np.zeros((len(airports), len(airports)), np.float32)
    links[codes[: len(routes)], codes[len(routes) :]] = 1
    np.fill_diagonal(links, 0)
    shared = spark.sparkContext.broadcast((links, airports))

    def through(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, airports = shared.value
        for batch in batches:
            yield pd.DataFrame({"airport": airports, "betweenness": _dependence(links.astype(float), batch["id"].to_numpy())})

    starts = spark.range(0, len(airports), 1, len(airports) // STARTS_PER_TASK + 1)
    return starts.mapInPandas(through, "airport string, betweenness double").groupBy("airport").agg(
        F.sum("betweenness").alias("betweenness")
    )


def route_network_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_network_components(read_ontime(spark, tables_dir))


def fewest_legs_between_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fewest_legs_between_airports(read_ontime(spark, tables_dir))


def airport_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_pagerank(read_ontime(spark, tables_dir))


def airport_betweenness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_betweenness(read_ontime(spark, tables_dir))


# Reference SQL (DuckDB): connected components and breadth-first search as recursive queries.
ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS a, dest AS b FROM ontime UNION SELECT DISTINCT dest, origin FROM ontime),
reach(a, b) AS (
  SELECT a, a FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
c AS (SELECT a AS airport, min(b) AS component FROM reach GROUP BY a)
SELECT airport, component, COUNT(*) OVER (PARTITION BY component) AS size FROM c
"""

FEWEST_LEGS_BETWEEN_AIRPORTS_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT origin AS a, dest AS b FROM ({q.completed_cte()}) WHERE origin <> dest),
bfs(a, b, legs) AS (
  SELECT a, b, 1 FROM l
  UNION
  SELECT bfs.a, l.b, bfs.legs + 1 FROM bfs JOIN l ON bfs.b = l.a
  WHERE bfs.legs < (SELECT COUNT(DISTINCT a) FROM l) + 1)
SELECT a AS origin, b AS dest, CAST(MIN(legs) AS INTEGER) AS legs FROM bfs WHERE a <> b GROUP BY a, b
"""

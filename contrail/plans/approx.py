"""Approximate answers with bounded error, and development samples.

Sketches aggregate partially on the map side and merge in fixed-size
state, so their cost per group does not depend on how many rows a group
(say, the largest carrier or the hub's routes) holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.operators.sampling import stratified_sample
from contrail.sources.tables import read_ontime


def approx_distinct_routes_by_carrier(ontime: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct directed routes per carrier (HyperLogLog++, relative sd ``rsd``)."""
    route = F.xxhash64(F.col("origin"), F.col("dest"))
    return ontime.groupBy(F.col("unique_carrier").alias("carrier")).agg(
        F.approx_count_distinct(route, rsd).cast("double").alias("routes_estimate")
    )


def approx_arrival_delay_quantiles_by_route(ontime: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile arrival delay of completed flights per route.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``flights / accuracy``.
    """
    delays = completed(ontime).where(F.col("t_arr_delay").isNotNull())
    q = F.percentile_approx("t_arr_delay", [0.5, 0.9], accuracy)
    return (
        delays.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("origin", "dest", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_routes_by_carrier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_routes_by_carrier(read_ontime(spark, tables_dir))


def approx_arrival_delay_quantiles_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_arrival_delay_quantiles_by_route(read_ontime(spark, tables_dir))


def sample_flights_by_carrier(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each carrier's rows, columns unchanged."""
    return stratified_sample(read_ontime(spark, tables_dir), "unique_carrier", fraction, seed)

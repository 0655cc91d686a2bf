"""How much of a departure delay is due to the carrier, and how much to the airport.

A flight's delay is explained as the mean of all flights plus an effect of its
carrier plus an effect of its airport, with the least sum of squared errors. Flights
are summed up per carrier and airport first. Eliminating the airports, which far
outnumber carriers, leaves one equation per carrier, solved exactly by the program.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_int
from contrail.operators.cleaning import completed
from contrail.scratch import saved
from contrail.sources.tables import read_ontime


def _groups(linked: np.ndarray) -> np.ndarray:
    """Number of the connected part that each node of a symmetric relation belongs to."""
    group = np.arange(len(linked))
    while True:
        lowest = np.where(linked, group[None, :], len(linked)).min(axis=1)
        if (lowest == group).all():
            return group
        group = lowest


def solve_carriers(flights: np.ndarray, delays: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effects of carriers up to one constant per connected part, and these parts.

    ``delays`` are sums with the airports' means taken out, and ``shared[a, b]`` sums over
    airports the product of both carriers' flights by all flights there.
    """
    group = _groups(shared > 0)
    effects = np.zeros(len(flights))
    equations = np.diag(flights) - shared
    for part in np.unique(group):
        # The first carrier of a part stays at 0, which makes the others unique.
        free = np.flatnonzero(group == part)[1:]
        effects[free] = np.linalg.solve(equations[np.ix_(free, free)], delays[free])
    return effects, group


def carrier_and_airport_delay_effects(ontime: DataFrame) -> DataFrame:
    """One row per carrier and per airport: its flights, and the minutes of delay it adds.

    Carriers and airports joined by flights form a part; in each, the effects of
    the airports, weighted by flights, sum to 0.
    """
    spark = ontime.sparkSession
    flights = completed(ontime).select(
        F.col("airline_id").alias("carrier"), F.col("origin").alias("airport"), decimal_int("dep_delay").alias("delay")
    )
    cells = saved(
        flights.where("delay IS NOT NULL").groupBy("carrier", "airport")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("total"))
    )
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    cells = cells.withColumn("total", F.col("total") - F.col("n") * F.lit(mean))
    airports = saved(cells.groupBy("airport").agg(F.sum("n").alias("airport_n"), F.sum("total").alias("airport_total")))
    placed = saved(cells.join(airports, "airport"))
    other = placed.select("airport", F.col("carrier").alias("other"), F.col("n").alias("other_n"))
    own = placed.groupBy("carrier").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("airport_total") / F.col("airport_n")).alias("delays")
    ).orderBy("carrier").toPandas()
    pairs = placed.join(other, "airport").groupBy("carrier", "other").agg(
        F.sum(F.col("n") * F.col("other_n") / F.col("airport_n")).alias("shared")
    ).toPandas()
    place = pd.Series(np.arange(len(own)), own["carrier"])
    shared = np.zeros((len(own), len(own)))
    shared[place[pairs["carrier"]], place[pairs["other"]]] = pairs["shared"]
    effects, group = solve_carriers(own["n"].to_numpy(float), own["delays"].to_numpy(float), shared)
    rows = list(zip(own["carrier"], own["n"].tolist(), effects.tolist(), group.tolist()))
    carriers = spark.createDataFrame(rows, "carrier string, flights long, effect double, part long")

    known = placed.join(F.broadcast(carriers), "carrier")
    left = (F.sum("total") - F.sum(F.col("n") * F.col("effect"))) / F.sum("n")
    by_airport = saved(known.groupBy("airport", "part").agg(F.sum("n").alias("flights"), left.alias("effect")))
    shifts = by_airport.groupBy("part").agg((F.sum(F.col("flights") * F.col("effect")) / F.sum("flights")).alias("shift"))

    def effect_rows(df: DataFrame, kind: str, minutes) -> DataFrame:
        return df.join(F.broadcast(shifts), "part").select(
            F.lit(kind).alias("kind"), F.col(kind).alias("code"), "flights", minutes.alias("effect_minutes")
        )

    return effect_rows(carriers, "carrier", F.col("effect") + F.col("shift")).unionByName(
        effect_rows(by_airport, "airport", F.col("effect") - F.col("shift"))
    )


def carrier_and_airport_delay_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_and_airport_delay_effects(read_ontime(spark, tables_dir))

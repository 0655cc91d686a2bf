"""Does the tail of airport popularity follow a power law?

The law is fitted by maximum likelihood above a cut-off, and the cut-off is the
total at which the fitted law lies closest to the data. How good that is shows by
comparison: many samples are drawn from the fitted law and fitted in the same way,
each by a task's own, and the p-value is the share that lies at least as far
from its fit as the data do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.popularity import airport_totals
from contrail.sources.tables import read_markets

# The standard error of the p-value is at most 1/63.
SAMPLES = 1_000
SAMPLES_PER_TASK = 25


class TailFit(NamedTuple):
    """A power law above ``x_min``, and its largest distance from the data."""

    x_min: float
    n_tail: int
    alpha: float
    ks: float


def fit_tail(values: np.ndarray) -> TailFit | None:
    """The closest power law over all cut-offs; None if no tail has two distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    logs = np.log(distinct)
    above = np.cumsum(counts[::-1])[::-1]
    log_sums = np.cumsum((counts * logs)[::-1])[::-1]
    best = None
    for start in range(len(distinct) - 1):
        size = above[start]
        slope = size / (log_sums[start] - size * logs[start])
        law = -np.expm1(-slope * (logs[start:] - logs[start]))
        below = 1 - above[start:] / size
        reached = below + counts[start:] / size
        distance = max(np.abs(reached - law).max(), np.abs(below - law).max())
        if best is None or distance < best.ks:
            best = TailFit(distinct[start], int(size), 1 + slope, distance)
    return best


def draw_sample(values: np.ndarray, fit: TailFit, seed: int) -> np.ndarray:
    """As many values as the data have, from the fitted law above the cut-off and from the data below it."""
    random = np.random.default_rng(seed)
    low = values[values < fit.x_min]
    in_tail = random.binomial(len(values), fit.n_tail / len(values))
    tail = fit.x_min * (1 - random.random(in_tail)) ** (-1 / (fit.alpha - 1))
    return np.concatenate([tail, random.choice(low, len(values) - in_tail)]) if len(low) else tail


def fit_popularity_tail(markets: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """One row: number of airports with passengers, the fitted tail, and its p-value.

    The program holds one number per airport, and so does every task.
    """
    spark = markets.sparkSession
    totals = airport_totals(markets).where("passengers > 0").select("passengers").toPandas()
    values = np.sort(totals["passengers"].to_numpy(np.float64))
    fit = fit_tail(values)
    schema = "n long, n_tail long, x_min long, alpha double, ks double"
    if fit is None:
        found = spark.createDataFrame([(len(values), None, None, None, None)], schema)
        return found.withColumn("p_value", F.lit(None).cast("double"))
    shared = spark.sparkContext.broadcast(values)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            again = [fit_tail(draw_sample(shared.value, fit, int(seed))) for seed in batch["id"]]
            yield pd.DataFrame({"as_far": [float(own is not None and own.ks >= fit.ks) for own in again]})

    seeds = spark.range(0, samples, 1, max(1, samples // SAMPLES_PER_TASK))
    share = seeds.mapInPandas(refit, "as_far double").agg(F.avg("as_far").alias("p_value"))
    found = [F.lit(len(values)), F.lit(fit.n_tail), F.lit(int(fit.x_min)), F.lit(float(fit.alpha)), F.lit(float(fit.ks))]
    names = [field.split() for field in schema.split(", ")]
    return share.select(*[value.cast(kind).alias(name) for value, (name, kind) in zip(found, names)], "p_value")


def fit_popularity_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_popularity_tail(read_markets(spark, tables_dir))

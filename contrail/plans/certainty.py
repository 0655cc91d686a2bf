"""What punctuality figures can bear: how certain a ranking is, and when a carrier changed for good.

Both work on daily sums, so flights are read once. A task gets the sums of one
airport or carrier, which calendar and carriers bound, however many flights there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.sources.tables import read_ontime

REDRAWS = 2_000
SHORTEST_STRETCH = 30


def _ranks(flights: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Percentages on time and ranks of carriers (rows, in order of their codes) in every redraw (columns)."""
    share = np.divide(late, flights, out=np.full(flights.shape, np.inf), where=flights > 0)
    percent = np.where(flights > 0, np.trunc((1 - share) * 100), -np.inf)
    order = np.argsort(-percent, axis=0, kind="stable")
    ranks = np.empty(order.shape, np.int32)
    np.put_along_axis(ranks, order, np.arange(1, len(order) + 1, dtype=np.int32)[:, None], axis=0)
    return percent, ranks


def carrier_rank_certainty(ontime: DataFrame, redraws: int = REDRAWS, seed: int = 1) -> DataFrame:
    """Carriers ranked per origin by on-time departure, and how often redrawn days give them the same rank.

    Every redraw takes as many days as there are, with replacement, the same ones for all airports.
    """
    sums = completed(ontime).groupBy("origin", F.col("airline_id").alias("carrier"), F.col("flight_date").alias("day")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("t_dep_del15").alias("late")
    )
    days = sorted(row["flight_date"] for row in completed(ontime).select("flight_date").distinct().collect())
    # How often each redraw (column) takes each day.
    even = np.full(max(len(days), 1), 1 / max(len(days), 1))
    drawn = np.random.default_rng(seed).multinomial(len(days), even, redraws).T
    shared = ontime.sparkSession.sparkContext.broadcast(drawn.astype(np.uint16))

    def certainty(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        place = pd.Index(days).get_indexer(rows["day"])
        codes, carriers = pd.factorize(rows["carrier"], sort=True)
        flights, late = np.zeros((2, len(carriers), len(days)))
        flights[codes, place], late[codes, place] = rows["flights"], rows["late"]
        percent, actual = _ranks(flights.sum(axis=1, keepdims=True), late.sum(axis=1, keepdims=True))
        times = shared.value.astype(float)
        _, ranks = _ranks(flights @ times, late @ times)
        return pd.DataFrame({
            "origin": key[0], "carrier": carriers, "on_time_pct": percent[:, 0].astype(int), "rank": actual[:, 0],
            "certainty": (ranks == actual).mean(axis=1),
            "rank_low": np.percentile(ranks, 5, axis=1, method="inverted_cdf"),
            "rank_high": np.percentile(ranks, 95, axis=1, method="inverted_cdf"),
        })

    columns = "origin string, carrier string, on_time_pct int, rank int, certainty double, rank_low int, rank_high int"
    return sums.groupBy("origin").applyInPandas(certainty, columns)


def steady_stretches(flights: np.ndarray, on_time: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Starts of the stretches into which a daily series is best cut, by dynamic programming over the number of cuts.

    A cut's error sums flights times the squared distance of a day's ratio from its
    stretch's. Further stretches have to pay for themselves.
    """
    days = len(flights)
    total, hits = np.concatenate([[0], np.cumsum(flights)]), np.concatenate([[0], np.cumsum(on_time)])
    squares = np.concatenate([[0], np.cumsum(on_time**2 / flights)])

    def errors(end: int, starts: np.ndarray) -> np.ndarray:
        inside = squares[end] - squares[starts] - (hits[end] - hits[starts]) ** 2 / (total[end] - total[starts])
        return np.where(inside < 1e-9, 0.0, inside)

    ends = np.arange(days + 1)
    least = np.array([errors(end, np.array([0]))[0] if end >= shortest else np.inf for end in ends])
    cuts: list[np.ndarray] = []
    scores = [days * np.log(least[days]) if least[days] > 0 else -np.inf]
    for changes in range(1, days // shortest):
        longer, cut = np.full(days + 1, np.inf), np.zeros(days + 1, int)
        for end in range((changes + 1) * shortest, days + 1):
            starts = ends[changes * shortest : end - shortest + 1]
            found = least[starts] + errors(end, starts)
            cut[end] = starts[found.argmin()]
            longer[end] = found.min()
        least = longer
        cuts.append(cut)
        fit = days * np.log(least[days]) if least[days] > 0 else -np.inf
        scores.append(fit + 3 * changes * np.log(days))
    starts, end = [], days
    for cut in reversed(cuts[: int(np.argmin(scores))]):
        end = int(cut[end])
        starts.append(end)
    return [0, *reversed(starts)]


def carrier_punctuality_shifts(ontime: DataFrame) -> DataFrame:
    """Stretches of steady on-time arrival of every carrier, each with its ratio."""
    daily = completed(ontime).where("t_flight_date IS NOT NULL").groupBy(
        F.col("airline_id").alias("carrier"), F.col("t_flight_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("t_arr_del15") == 0).alias("on_time"))

    def stretches(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        starts = steady_stretches(rows["flights"].to_numpy(float), rows["on_time"].to_numpy(float))
        stretch = np.searchsorted(starts, rows.index, side="right")
        found = rows.groupby(stretch).agg(
            started_on=("day", "first"), ended_on=("day", "last"), flights=("flights", "sum"), on_time=("on_time", "sum")
        )
        return found.assign(carrier=key[0], on_time_ratio=found["on_time"] / found["flights"])[
            ["carrier", "started_on", "ended_on", "flights", "on_time_ratio"]
        ]

    columns = "carrier string, started_on date, ended_on date, flights long, on_time_ratio double"
    return daily.groupBy("carrier").applyInPandas(stretches, columns)


def carrier_rank_certainty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_rank_certainty(read_ontime(spark, tables_dir))


def carrier_punctuality_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_punctuality_shifts(read_ontime(spark, tables_dir))

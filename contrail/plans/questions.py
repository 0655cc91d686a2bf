"""The whole job, from zipped deliveries to stored answers that users look up by airport or route."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import itineraries, punctuality
from contrail.plans.ingest import ingest_ontime_archives
from contrail.plans.stores import (
    CARRIERS_BY_ORIGIN_TABLE,
    CARRIERS_BY_ROUTE_TABLE,
    DESTINATIONS_BY_ORIGIN_TABLE,
)
from contrail.session import work_path
from contrail.sinks.stored import WholeTable


def _answers(question: str, rows: DataFrame, value: str, member: str | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one question in the columns that all questions share."""

    def text(column: str | None) -> Column:
        return (F.lit(None) if column is None else F.col(column)).cast("string")

    return rows.select(
        F.lit(question).alias("question"),
        text("origin" if "origin" in within else None).alias("origin"),
        text("dest" if "dest" in within else None).alias("dest"),
        text(member).alias("member"),
        (F.col("rank") if member else F.lit(None)).cast("int").alias("rank"),
        F.col(value).cast("double").alias("value"),
    )


def answer_questions(ontime: DataFrame) -> DataFrame:
    """Rankings of airports, carriers, weekdays and destinations, and mean delays of routes, as one table."""
    ranked = punctuality.per_group_rankings(ontime)
    route = ("origin", "dest")
    answers = [
        _answers("top_airports_by_flights", punctuality.top_airports_by_flights(ontime), "flights", "airport"),
        _answers("top_carriers_on_time", punctuality.top_carriers_on_time(ontime), "on_time_pct", "carrier"),
        _answers("rank_weekdays", punctuality.rank_weekdays(ontime), "on_time_ratio", "weekday"),
        _answers("top_carriers_by_origin", ranked[CARRIERS_BY_ORIGIN_TABLE], "on_time_pct", "carrier", route[:1]),
        _answers("top_destinations_by_origin", ranked[DESTINATIONS_BY_ORIGIN_TABLE], "on_time_pct", "dest", route[:1]),
        _answers("top_carriers_by_route", ranked[CARRIERS_BY_ROUTE_TABLE], "on_time_pct", "carrier", route),
        _answers("mean_arrival_delay_by_route", punctuality.mean_arrival_delay_by_route(ontime), "mean_arr_delay", None, route),
    ]
    return reduce(DataFrame.unionByName, answers)


def answer_questions_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all questions from the delivered archives, and store the answers and the two-leg itineraries.

    Damaged archives are skipped and listed beside the flights.
    """
    flights = ingest_ontime_archives(spark, tables_dir)
    # The questions read flights as landed, where every field is text.
    landed = flights.select(*[F.col(name).cast("string").alias(name) for name in flights.columns])
    trips = WholeTable(spark, work_path(spark, "archives", tables_dir, "itineraries"), sort_by="flight_date")
    trips.replace(itineraries.best_two_leg_itineraries(landed))
    answers = WholeTable(spark, work_path(spark, "archives", tables_dir, "answers"), sort_by="origin")
    answers.replace(answer_questions(landed))
    return answers.read()

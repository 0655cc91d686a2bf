"""Best two-leg itineraries: X->Y in the morning, Y->Z in the afternoon two days later.

Legs are chosen independently, so each side is first reduced to its single
best flight per (date, origin, dest) and only those are joined: the join
sees one row per route and day instead of every flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import pad_hhmm
from contrail.operators.cleaning import completed
from contrail.operators.joins import connect_legs
from contrail.operators.ranking import best_per_group
from contrail.plans import sqltext as q
from contrail.plans.stores import ITINERARIES_TABLE, store_result
from contrail.scratch import saved
from contrail.sources.tables import read_ontime

ITINERARY_COLUMNS = (
    "flight_date", "first_leg_origin", "first_leg_dest", "second_leg_dest",
    "first_leg_carrier", "first_leg_departure_time", "first_leg_flight_number", "first_leg_arr_delay",
    "second_leg_carrier", "second_leg_departure_time", "second_leg_flight_date",
    "second_leg_flight_number", "second_leg_arr_delay",
)
ITINERARY_KEYS = ("flight_date", "first_leg_origin", "first_leg_dest", "second_leg_dest")


def itinerary_legs(ontime: DataFrame, year: int | None = 2008) -> DataFrame:
    """Completed flights usable as legs: real date (in ``year``), valid hhmm and a known arrival delay."""
    legs = completed(ontime).where(
        F.col("t_flight_date").isNotNull()
        & F.col("t_hhmm").isNotNull()
        & F.col("t_arr_delay").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
    )
    if year is not None:
        start, end = f"{year}-01-01", f"{year + 1}-01-01"
        # The text prefix is implied by a real date in the year and reaches the
        # Parquet scan, which skips row groups of other years by their statistics.
        legs = legs.where(
            F.col("flight_date").startswith(f"{year}-")
            & (F.col("t_flight_date") >= F.lit(start).cast("date"))
            & (F.col("t_flight_date") < F.lit(end).cast("date"))
        )
    return legs.select(
        F.col("t_flight_date").alias("date"),
        "origin",
        "dest",
        "carrier",
        "flight_num",
        F.col("t_hhmm").alias("dep"),
        F.col("t_arr_delay").alias("delay"),
    )


def best_legs(legs: DataFrame, cutoff: int = 1200) -> DataFrame:
    """The best morning and the best afternoon leg per (date, origin, dest).

    Both halves are ranked by one window partitioned by (date, origin, dest,
    half), so the flights are scanned and shuffled once for both sides of
    the later join. Order: least delay, then departure time, carrier and
    flight number as an integer.
    """
    halves = legs.where(F.col("dep") != cutoff).withColumn("morning", F.col("dep") < cutoff)
    order = [
        F.asc("delay"), F.asc("dep"), F.asc("carrier"),
        F.asc_nulls_last(F.col("flight_num").try_cast("int")), F.asc("flight_num"),
    ]
    return best_per_group(halves, ["date", "origin", "dest", "morning"], order)


def _side(best: DataFrame, morning: bool, cutoff: int, prefix: str) -> DataFrame:
    half = best.where(F.col("morning") == F.lit(morning))
    cols = ["date", "origin", "dest", "carrier", "flight_num", "dep", "delay"]
    return half.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def best_two_leg_itineraries(
    ontime: DataFrame, year: int | None = 2008, stopover_days: int = 2, cutoff: int = 1200
) -> DataFrame:
    """For each date and X->Y->Z, the least-delayed morning leg and afternoon leg ``stopover_days`` later.

    Morning legs leave strictly before ``cutoff`` and afternoon legs strictly
    after it; Z may equal X. Dates are written ``dd/MM/yyyy`` and departure
    times as four digits.
    """
    # Both join sides read the best legs, which are computed once, from one scan
    # and one shuffle of the flights.
    best = saved(best_legs(itinerary_legs(ontime, year), cutoff))
    first = _side(best, True, cutoff, "a_")
    second = _side(best, False, cutoff, "b_")
    pairs = connect_legs(first, second, stopover_days)
    return pairs.select(
        F.date_format("a_date", "dd/MM/yyyy").alias("flight_date"),
        F.col("a_origin").alias("first_leg_origin"),
        F.col("a_dest").alias("first_leg_dest"),
        F.col("b_dest").alias("second_leg_dest"),
        F.col("a_carrier").alias("first_leg_carrier"),
        pad_hhmm("a_dep").alias("first_leg_departure_time"),
        F.col("a_flight_num").alias("first_leg_flight_number"),
        F.col("a_delay").alias("first_leg_arr_delay"),
        F.col("b_carrier").alias("second_leg_carrier"),
        pad_hhmm("b_dep").alias("second_leg_departure_time"),
        F.date_format("b_date", "dd/MM/yyyy").alias("second_leg_flight_date"),
        F.col("b_flight_num").alias("second_leg_flight_number"),
        F.col("b_delay").alias("second_leg_arr_delay"),
    )


def hub_connection_counts(
    ontime: DataFrame, year: int | None = 2008, stopover_days: int = 2, cutoff: int = 1200
) -> DataFrame:
    """Per connecting airport and first-leg day, how many itineraries the search yields.

    inbound_routes counts origins with a morning leg into the airport that
    day, outbound_routes destinations with an afternoon leg out of it
    ``stopover_days`` later; their product is the number of itineraries
    through it. Both sides are counted by one aggregation over a single
    scan, so no pair is ever built. The sum of ``itineraries`` equals the row count of
    :func:`best_two_leg_itineraries`; the largest values show where the
    itinerary join and its serving table are heaviest.
    """
    legs = itinerary_legs(ontime, year).where(F.col("dep") != cutoff)
    # Each leg meets the connection at one airport and first-leg day, in one role:
    # a morning leg arrives there, an afternoon leg leaves it stopover_days later.
    morning = F.col("dep") < cutoff
    ends = legs.select(
        F.when(morning, F.col("dest")).otherwise(F.col("origin")).alias("airport"),
        F.when(morning, F.col("date")).otherwise(F.date_sub("date", stopover_days)).alias("flight_date"),
        morning.alias("inbound"),
        F.when(morning, F.col("origin")).otherwise(F.col("dest")).alias("partner"),
    )
    routes = ends.groupBy("airport", "flight_date", "inbound").agg(F.count_distinct("partner").alias("routes"))
    counts = routes.groupBy("airport", "flight_date").agg(
        F.max(F.when(F.col("inbound"), F.col("routes"))).alias("inbound_routes"),
        F.max(F.when(~F.col("inbound"), F.col("routes"))).alias("outbound_routes"),
    )
    return counts.where(F.col("inbound_routes").isNotNull() & F.col("outbound_routes").isNotNull()).select(
        "airport",
        "flight_date",
        "inbound_routes",
        "outbound_routes",
        (F.col("inbound_routes") * F.col("outbound_routes")).alias("itineraries"),
    )


def hub_connection_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hub_connection_counts(read_ontime(spark, tables_dir))


def best_two_leg_itineraries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 2008 itineraries and store them keyed by date and the three airports."""
    rows = best_two_leg_itineraries(read_ontime(spark, tables_dir))
    return store_result(spark, tables_dir, ITINERARIES_TABLE, rows).select(*ITINERARY_COLUMNS)


# Reference SQL (DuckDB): the same search with window functions.
_LEGS = f"""
WITH c AS ({q.completed_cte()}),
legs AS (
  SELECT t_flight_date AS date, origin, dest, carrier, flight_num, t_hhmm AS dep, t_arr_delay AS delay
  FROM c WHERE t_flight_date IS NOT NULL AND t_hhmm IS NOT NULL AND t_arr_delay IS NOT NULL
    AND year(t_flight_date) = 2008),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, origin, dest, dep < 1200
                               ORDER BY delay, dep, carrier, TRY_CAST(flight_num AS INTEGER) NULLS LAST, flight_num) AS rn
  FROM legs WHERE dep <> 1200),
a AS (SELECT * FROM ranked WHERE rn = 1 AND dep < 1200),
b AS (SELECT * FROM ranked WHERE rn = 1 AND dep > 1200)"""

HUB_CONNECTION_COUNTS_SQL = f"""{_LEGS},
i AS (SELECT dest AS airport, date AS flight_date, COUNT(*) AS inbound_routes FROM a GROUP BY 1, 2),
o AS (SELECT origin AS airport, CAST(date - 2 AS DATE) AS flight_date, COUNT(*) AS outbound_routes FROM b GROUP BY 1, 2)
SELECT i.airport, i.flight_date, inbound_routes, outbound_routes, inbound_routes * outbound_routes AS itineraries
FROM i JOIN o ON i.airport = o.airport AND i.flight_date = o.flight_date
"""

BEST_TWO_LEG_ITINERARIES_SQL = f"""{_LEGS}
SELECT strftime(a.date, '%d/%m/%Y') AS flight_date, a.origin AS first_leg_origin, a.dest AS first_leg_dest,
       b.dest AS second_leg_dest, a.carrier AS first_leg_carrier, lpad(CAST(a.dep AS VARCHAR), 4, '0') AS first_leg_departure_time,
       a.flight_num AS first_leg_flight_number, a.delay AS first_leg_arr_delay, b.carrier AS second_leg_carrier,
       lpad(CAST(b.dep AS VARCHAR), 4, '0') AS second_leg_departure_time, strftime(b.date, '%d/%m/%Y') AS second_leg_flight_date,
       b.flight_num AS second_leg_flight_number, b.delay AS second_leg_arr_delay
FROM a JOIN b ON a.dest = b.origin AND b.date = a.date + 2
"""

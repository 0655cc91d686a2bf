"""Trips for travellers with flexible dates, found among the stored two-leg itineraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import normalise_code
from contrail.plans import itineraries
from contrail.plans import sqltext as q
from contrail.plans.serving import current_tables
from contrail.plans.stores import ITINERARIES_TABLE
from contrail.sources.tables import TRIPS, read_table


def answer_trip_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The itinerary with the least total arrival delay for each request that has a fitting one.

    Requests without a stop need only the best itinerary per day between their
    airports, so the choice among stops is made once per day, not per request.
    """
    asked = requests.select(
        "trip_id", normalise_code("origin").alias("origin"), normalise_code("dest").alias("dest"),
        F.nullif(normalise_code("stop"), F.lit("")).alias("wanted_stop"), "first_date", "last_date",
    )
    found = stored.select(
        F.col("first_leg_origin").alias("origin"),
        F.col("second_leg_dest").alias("dest"),
        F.struct(
            (F.col("first_leg_arr_delay") + F.col("second_leg_arr_delay")).alias("total_arr_delay"),
            F.to_date("flight_date", "dd/MM/yyyy").alias("flight_date"),
            F.col("first_leg_dest").alias("stop"),
            "first_leg_carrier", "first_leg_flight_number", "second_leg_carrier", "second_leg_flight_number",
        ).alias("trip"),
    )
    daily = found.groupBy("origin", "dest", F.col("trip.flight_date").alias("day")).agg(F.min("trip").alias("trip")).drop("day")
    in_time = F.col("trip.flight_date").between(F.col("first_date"), F.col("last_date"))
    anywhere = asked.where("wanted_stop IS NULL").join(daily, ["origin", "dest"]).where(in_time)
    by_stop = found.withColumn("wanted_stop", F.col("trip.stop"))
    through = asked.join(by_stop, ["origin", "dest", "wanted_stop"]).where(in_time)
    best = anywhere.select("trip_id", "trip").unionByName(through.select("trip_id", "trip"))
    return best.groupBy("trip_id").agg(F.min("trip").alias("trip")).select(
        "trip_id", "trip.flight_date", "trip.stop", "trip.first_leg_carrier", "trip.first_leg_flight_number",
        "trip.second_leg_carrier", "trip.second_leg_flight_number", "trip.total_arr_delay",
    )


def answer_trip_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = current_tables(spark, tables_dir)[ITINERARIES_TABLE]
    return answer_trip_requests(read_table(spark, tables_dir, TRIPS), stored)


# Reference SQL (DuckDB)
ANSWER_TRIP_REQUESTS_SQL = f"""
WITH i AS (SELECT *, CAST(strptime(flight_date, '%d/%m/%Y') AS DATE) AS day, first_leg_arr_delay + second_leg_arr_delay AS total
           FROM ({itineraries.BEST_TWO_LEG_ITINERARIES_SQL})),
r AS (SELECT trip_id, {q.code('origin')} AS x, {q.code('dest')} AS z, {q.code('stop')} AS y, first_date, last_date FROM trip_requests),
c AS (SELECT trip_id, day, i.*, row_number() OVER (PARTITION BY trip_id ORDER BY total, day, first_leg_dest) AS place
      FROM r JOIN i ON first_leg_origin = x AND second_leg_dest = z AND (y IS NULL OR y = '' OR first_leg_dest = y)
        AND day BETWEEN first_date AND last_date)
SELECT trip_id, day AS flight_date, first_leg_dest AS stop, first_leg_carrier, first_leg_flight_number, second_leg_carrier,
       second_leg_flight_number, total AS total_arr_delay
FROM c WHERE place = 1
"""

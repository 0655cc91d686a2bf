"""Delays compared: over time, with what is usual on a route, between flights of an aircraft, and in passengers.

As in the other punctuality questions, flights are aggregated before anything
is compared, so windows and joins see one row per route, carrier or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import HHMM_TEXT, decimal_long, normalise_code
from contrail.operators.cleaning import completed
from contrail.operators.metrics import on_time_ratio
from contrail.plans import sqltext as q
from contrail.sources.tables import read_markets, read_ontime


def carrier_delay_trend_by_route(ontime: DataFrame) -> DataFrame:
    """On-time arrival ratio per route, carrier and month, beside that of the carrier's previous month there."""
    flights = completed(ontime).where(F.col("t_flight_date").isNotNull())
    months = flights.groupBy(
        "origin", "dest", F.col("airline_id").alias("carrier"), F.date_format("t_flight_date", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("flights"), on_time_ratio("t_arr_del15").alias("on_time_ratio"))
    earlier = Window.partitionBy("origin", "dest", "carrier").orderBy("month")
    return months.withColumn("previous_on_time_ratio", F.lag("on_time_ratio").over(earlier))


def carrier_on_time_against_routes(ontime: DataFrame) -> DataFrame:
    """On-time arrivals per carrier, against the number its routes' usual ratios would give."""
    counts = completed(ontime).groupBy("origin", "dest", F.col("airline_id").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("t_arr_del15") == 0).alias("on_time")
    )
    route = Window.partitionBy("origin", "dest")
    usual = F.sum("on_time").over(route) / F.sum("flights").over(route)
    totals = counts.withColumn("expected", F.col("flights") * usual).groupBy("carrier").agg(
        F.sum("flights").alias("flights"), F.sum("on_time").alias("on_time"), F.sum("expected").alias("expected_on_time")
    )
    expected = F.col("expected_on_time")
    return totals.withColumn("score", F.when(expected != 0, F.col("on_time") / expected))


def late_aircraft_knock_on(ontime: DataFrame) -> DataFrame:
    """Per carrier, turns of an aircraft within a day, and how lateness of the inbound flight carries over.

    Flights of an aircraft that leave at the same scheduled time are one step;
    a step's arrivals are looked up from the step after it.
    """
    usable = F.col("t_flight_date").isNotNull() & (F.trim("tail_num") != "") & F.col("crs_dep_time").rlike(HHMM_TEXT)
    flights = (
        completed(ontime)
        .where(usable)
        .select(
            F.col("t_flight_date").alias("day"), "tail_num", F.col("airline_id").alias("carrier"), "origin", "dest",
            F.col("t_dep_time").alias("leaves"), F.col("t_dep_del15").alias("left_late"), F.col("t_arr_del15").alias("arrived_late"),
        )
        .distinct()
    )
    step = ["day", "tail_num", "leaves"]
    arrivals = flights.groupBy(*step).agg(F.collect_set(F.struct("dest", "arrived_late")).alias("arrivals"))
    before = Window.partitionBy("day", "tail_num").orderBy("leaves")
    inbound = arrivals.select(*step, F.lag("arrivals").over(before).alias("inbound")).where("inbound IS NOT NULL")
    here = F.filter("inbound", lambda a: a["dest"] == F.col("origin"))
    turns = (
        flights.join(inbound, step)
        .withColumn("here", here)
        .where(F.size("here") > 0)
        .select("carrier", (F.col("left_late") == 1).alias("late"), F.exists("here", lambda a: a["arrived_late"] == 1).alias("after_late"))
    )
    return turns.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_if("after_late").alias("late_inbound"),
        F.count_if(F.col("late") & F.col("after_late")).alias("late_after_late"),
        F.count_if(F.col("late") & ~F.col("after_late")).alias("late_after_on_time"),
    )


def late_passengers_by_route(markets: DataFrame, ontime: DataFrame) -> DataFrame:
    """Passengers per route and month times the share of its flights that arrived late."""
    route = [normalise_code("origin").alias("origin"), normalise_code("dest").alias("dest")]
    month = F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM").alias("month")
    traffic = (
        markets.select(*route, month, decimal_long("passengers").alias("passengers"))
        .where("passengers IS NOT NULL")
        .groupBy("origin", "dest", "month")
        .agg(F.sum("passengers").alias("passengers"))
    )
    flights = (
        completed(ontime)
        .where(F.col("t_flight_date").isNotNull())
        .select(*route, F.date_format("t_flight_date", "yyyy-MM").alias("month"), (F.col("t_arr_del15") != 0).cast("int").alias("late"))
        .groupBy("origin", "dest", "month")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("late").alias("late_ratio"))
    )
    return traffic.join(flights, ["origin", "dest", "month"]).withColumn(
        "late_passengers", F.col("passengers") * F.col("late_ratio")
    )


def carrier_delay_trend_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_delay_trend_by_route(read_ontime(spark, tables_dir))


def carrier_on_time_against_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_on_time_against_routes(read_ontime(spark, tables_dir))


def late_aircraft_knock_on_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_aircraft_knock_on(read_ontime(spark, tables_dir))


def late_passengers_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_passengers_by_route(read_markets(spark, tables_dir), read_ontime(spark, tables_dir))


# Reference SQL (DuckDB)
CARRIER_DELAY_TREND_BY_ROUTE_SQL = f"""
WITH m AS (SELECT origin, dest, airline_id AS carrier, strftime(t_flight_date, '%Y-%m') AS month, COUNT(*) AS flights,
                  1 - AVG(t_arr_del15) AS on_time_ratio
           FROM ({q.completed_cte()}) WHERE t_flight_date IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT arg_max(p.on_time_ratio, p.month) FROM m p WHERE p.origin = m.origin AND p.dest = m.dest
           AND p.carrier = m.carrier AND p.month < m.month) AS previous_on_time_ratio FROM m
"""

CARRIER_ON_TIME_AGAINST_ROUTES_SQL = f"""
WITH f AS ({q.completed_cte()}),
u AS (SELECT origin, dest, AVG(CASE WHEN t_arr_del15 = 0 THEN 1.0 ELSE 0 END) AS usual FROM f GROUP BY ALL),
t AS (SELECT airline_id AS carrier, COUNT(*) AS flights, COUNT(*) FILTER (WHERE t_arr_del15 = 0) AS on_time,
             SUM(usual) AS expected_on_time FROM f JOIN u USING (origin, dest) GROUP BY ALL)
SELECT *, CASE WHEN expected_on_time <> 0 THEN on_time / expected_on_time END AS score FROM t
"""

LATE_AIRCRAFT_KNOCK_ON_SQL = f"""
WITH f AS (SELECT DISTINCT t_flight_date AS day, tail_num, airline_id AS carrier, origin, dest, CAST(crs_dep_time AS INTEGER) AS leaves,
                  t_dep_del15 AS dep, t_arr_del15 AS arr
           FROM ({q.completed_cte()})
           WHERE t_flight_date IS NOT NULL AND trim(tail_num) <> '' AND regexp_full_match(crs_dep_time, '[0-9]{{1,4}}')),
p AS (SELECT f.*, (SELECT MAX(leaves) FROM f e WHERE e.day = f.day AND e.tail_num = f.tail_num AND e.leaves < f.leaves) AS earlier FROM f),
t AS (SELECT p.carrier, p.dep, p.day, p.tail_num, p.leaves, p.dest, p.origin, p.arr, MAX(CASE WHEN e.arr = 1 THEN 1 ELSE 0 END) AS late
      FROM p JOIN f e ON e.day = p.day AND e.tail_num = p.tail_num AND e.leaves = p.earlier AND e.dest = p.origin GROUP BY ALL)
SELECT carrier, COUNT(*) AS turns, COUNT(*) FILTER (WHERE late = 1) AS late_inbound,
       COUNT(*) FILTER (WHERE dep = 1 AND late = 1) AS late_after_late,
       COUNT(*) FILTER (WHERE dep = 1 AND late = 0) AS late_after_on_time
FROM t GROUP BY carrier
"""

LATE_PASSENGERS_BY_ROUTE_SQL = f"""
WITH m AS (SELECT {q.code('origin')} AS origin, {q.code('dest')} AS dest, printf('%04d-%02d', year, month) AS month,
                  CAST(SUM({q.num('passengers', 'BIGINT')}) AS BIGINT) AS passengers
           FROM markets WHERE {q.num('passengers', 'BIGINT')} IS NOT NULL GROUP BY ALL),
f AS (SELECT {q.code('origin')} AS origin, {q.code('dest')} AS dest, strftime(t_flight_date, '%Y-%m') AS month, COUNT(*) AS flights,
             AVG(CASE WHEN t_arr_del15 <> 0 THEN 1.0 ELSE 0 END) AS late_ratio
      FROM ({q.completed_cte()}) WHERE t_flight_date IS NOT NULL GROUP BY ALL)
SELECT origin, dest, month, passengers, flights, late_ratio, passengers * late_ratio AS late_passengers
FROM m JOIN f USING (origin, dest, month)
"""

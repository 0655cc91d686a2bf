"""Distinct aircraft per airport over any span of months, from sketches that are kept and merged.

A sketch per airport and month is stored once. Merging the sketches of a span
counts an aircraft seen in several months once, so no span reads flights again, and
a new month adds only its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.plans import sqltext as q
from contrail.scratch import new_folder
from contrail.sinks.stored import PartitionedTable
from contrail.sources.tables import read_ontime

# Sketches of 2^13 registers are off by about 1%.
PRECISION = 13


def sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "month string, airport string, aircraft binary", "month")


def add_months(ontime: DataFrame, sketches: PartitionedTable) -> None:
    """Store the sketches of all months after those stored; flights of earlier months are not read."""
    known = sketches.read().agg(F.max("month")).first()[0]
    # Any text that begins with a later month is greater than the known one with a character after "-" and digits.
    new = ontime if known is None else ontime.where(F.col("flight_date") > f"{known}~")
    seen = completed(new).where("t_flight_date IS NOT NULL AND trim(tail_num) <> ''").select(
        F.date_format("t_flight_date", "yyyy-MM").alias("month"), "tail_num", "origin", "dest"
    )
    ends = seen.select("month", "tail_num", F.explode(F.array("origin", "dest")).alias("airport"))
    sketches.replace(ends.groupBy("month", "airport").agg(F.hll_sketch_agg("tail_num", F.lit(PRECISION)).alias("aircraft")))


def aircraft_in_spans(sketches: PartitionedTable) -> DataFrame:
    """Estimated aircraft of every airport in every span between two stored months."""
    stored = sketches.read()
    months = stored.select("month").distinct()
    spans = months.select(F.col("month").alias("first_month")).join(
        months.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month")
    )
    inside = stored.join(F.broadcast(spans), F.col("month").between(F.col("first_month"), F.col("last_month")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft_estimate")
    return inside.groupBy("airport", "first_month", "last_month").agg(estimate)


def approx_distinct_aircraft_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed months, the last one as a later delivery, and answer all spans."""
    ontime, sketches = read_ontime(spark, tables_dir), sketch_table(spark, new_folder(spark))
    last = completed(ontime).agg(F.date_format(F.max("t_flight_date"), "yyyy-MM")).first()[0]
    if last is not None:
        add_months(ontime.where(F.col("flight_date") < last), sketches)
        add_months(ontime, sketches)
    return aircraft_in_spans(sketches)


# Reference SQL (DuckDB): exact counts
DISTINCT_AIRCRAFT_BY_AIRPORT_SQL = f"""
WITH f AS (SELECT strftime(t_flight_date, '%Y-%m') AS month, tail_num, origin, dest FROM ({q.completed_cte()})
           WHERE t_flight_date IS NOT NULL AND trim(tail_num) <> ''),
s AS (SELECT DISTINCT month, tail_num, origin AS airport FROM f UNION SELECT month, tail_num, dest FROM f),
m AS (SELECT DISTINCT month FROM s)
SELECT airport, a.month AS first_month, b.month AS last_month, COUNT(DISTINCT tail_num) AS aircraft
FROM s JOIN m a ON s.month >= a.month JOIN m b ON s.month <= b.month GROUP BY ALL
"""

"""Ways to get there: the earliest arrival with any number of connecting flights, and the next flight after a cancelled one."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import hhmm_value
from contrail.operators.cleaning import completed, is_completed, typed_view
from contrail.plans import sqltext as q
from contrail.scratch import saved
from contrail.sources.tables import read_ontime

DAY_MINUTES = 24 * 60
CHANGE_MINUTES = 45
ORIGINS_PER_TASK = 500

# Legs tried at once, few enough for a processor's cache.
LEGS_AT_ONCE = 256

# Timetables searched by one task, and the most tasks.
DAYS_PER_TASK, MOST_TASKS = 8, 2_000
NEVER = np.int32(1 << 30)


def _clock_minutes(column: str) -> Column:
    """Minutes after midnight of ``hhmm`` text, null if no clock shows it."""
    value = hhmm_value(column)
    return F.when(value % 100 < 60, F.floor(value / 100) * 60 + value % 100).cast("int")


def scheduled_legs(ontime: DataFrame) -> DataFrame:
    """(day, origin, dest, leaves, arrives) of completed flights, in minutes after the day's midnight.

    A flight arrives when the clock next shows its arrival time. Of flights that
    leave together on a route only the one that arrives first is kept, so a
    route has a bounded number of legs a day.
    """
    timed = completed(ontime).select(
        F.col("t_flight_date").alias("day"), "origin", "dest",
        _clock_minutes("crs_dep_time").alias("leaves"), _clock_minutes("crs_arr_time").alias("clock"),
    ).dropna()
    under_way = F.pmod(F.col("clock") - F.col("leaves") - 1, F.lit(DAY_MINUTES)) + 1
    return timed.groupBy("day", "origin", "dest", "leaves").agg(F.min(F.col("leaves") + under_way).alias("arrives"))


def _search(change_minutes: int):
    """Search of one day's timetable for the journeys of a block of origins."""

    def search(key: tuple[pa.Scalar, ...], legs: pa.Table) -> pa.Table:
        day, block, blocks = key[0], key[1].as_py(), key[2].as_py()
        legs = legs.sort_by("dest")
        places = pa.chunked_array([*legs["origin"].chunks, *legs["dest"].chunks]).combine_chunks().dictionary_encode()
        airports, codes = places.dictionary, places.indices.to_numpy()
        starts, ends = codes[: len(legs)], codes[len(legs) :]
        leaves, arrival = legs["leaves"].to_numpy(), legs["arrives"].to_numpy()
        # arrives[a, o]: the earliest arrival at airport a from the block's o-th origin with the legs so far.
        own = np.flatnonzero([zlib.crc32(code.encode()) % blocks == block for code in airports.to_pylist()])
        column = np.full(len(airports), -1)
        column[own] = np.arange(len(own))
        arrives = np.full((len(airports), len(own)), NEVER)
        first = ~legs["next_day"].to_numpy() & (column[starts] >= 0)
        np.minimum.at(arrives, (ends[first], column[starts[first]]), arrival[first])
        faster = arrives < NEVER
        count = faster.astype(np.int32)
        for rounds in itertools.count(2):
            longer = arrives.copy()
            # Only legs from airports that were reached earlier in the last round can lead to anything new.
            useful = np.flatnonzero(faster.any(axis=1)[starts])
            for some in np.split(useful, range(LEGS_AT_ONCE, len(useful), LEGS_AT_ONCE)):
                caught = arrives[starts[some]] <= leaves[some, None] - change_minutes
                reached = np.where(caught, arrival[some, None], NEVER)
                groups = np.flatnonzero(np.diff(ends[some], prepend=-1))
                if len(groups):
                    to = ends[some[groups]]
                    longer[to] = np.minimum(longer[to], np.minimum.reduceat(reached, groups, axis=0))
            faster = longer < arrives
            if not faster.any():
                break
            count[faster] = rounds
            arrives = longer
        # A journey may come back to its origin, to leave from there on the next day.
        arrives[own, np.arange(len(own))] = NEVER
        dest, origin = np.nonzero(arrives < NEVER)
        return pa.table({
            "day": pa.repeat(day, len(dest)), "origin": airports.take(pa.array(own[origin])), "dest": airports.take(pa.array(dest)),
            "arrives": arrives[dest, origin], "legs": count[dest, origin],
        })

    return search


def earliest_arrivals(ontime: DataFrame, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """For every day and pair of airports with a journey: its earliest arrival, and the fewest legs that reach it.

    The first leg leaves on the day itself and further ones on that day or the
    next, at least ``change_minutes`` after the arrival before. A task searches
    the timetable of a day for a block of origins, in rounds of one more leg,
    until no arrival gets earlier. What it holds is bounded by routes and minutes
    of the clock, however many flights there are.
    """
    legs = saved(scheduled_legs(ontime))
    next_day = legs.select(
        F.date_sub("day", 1).alias("day"), "origin", "dest",
        (F.col("leaves") + DAY_MINUTES).alias("leaves"), (F.col("arrives") + DAY_MINUTES).alias("arrives"),
    )
    size = legs.agg(F.count_distinct("origin").alias("origins"), F.count_distinct("day").alias("days")).first()
    blocks = size["origins"] // ORIGINS_PER_TASK + 1
    # Timetables are small beside the work they cause, so tasks are cut by days, not by bytes.
    tasks = min(size["days"] * blocks // DAYS_PER_TASK + 1, MOST_TASKS)
    timetable = (
        legs.withColumn("next_day", F.lit(False))
        .unionByName(next_day.withColumn("next_day", F.lit(True)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("blocks", F.lit(blocks))
        .repartition(tasks, "day", "block", "blocks")
    )
    found = timetable.groupBy("day", "block", "blocks").applyInArrow(
        _search(change_minutes), "day date, origin string, dest string, arrives int, legs int"
    )
    return found.select(
        F.col("day").alias("flight_date"),
        "origin",
        "dest",
        F.date_add("day", F.floor(F.col("arrives") / DAY_MINUTES).cast("int")).alias("arrival_date"),
        F.concat(
            F.lpad(F.floor(F.col("arrives") % DAY_MINUTES / 60).cast("string"), 2, "0"),
            F.lpad((F.col("arrives") % 60).cast("string"), 2, "0"),
        ).alias("arrival_time"),
        "legs",
    )


def next_flight_after_cancellation(ontime: DataFrame) -> DataFrame:
    """For every cancelled flight, the completed flight on its route that leaves next, and the minutes until then.

    Cancelled and completed flights of a route lie in one line by departure, of
    which each minute holds one completed flight, so a single pass finds the next ones.
    """
    number = F.col("flight_num").try_cast("int")
    rows = typed_view(ontime).select(
        "t_flight_date", "origin", "dest", "airline_id", "flight_num",
        F.when(_clock_minutes("crs_dep_time").isNotNull(), F.col("t_hhmm")).alias("crs_dep_time"),
        (F.unix_date("t_flight_date").cast("long") * DAY_MINUTES + _clock_minutes("crs_dep_time")).alias("leaves"),
        is_completed().alias("flown"),
        (F.col("t_cancelled") == 1).alias("cancelled"),
    ).where("leaves IS NOT NULL")
    place = ["origin", "dest", "leaves"]
    named = F.struct("leaves", "airline_id", number.alias("number"), "flight_num")
    flown = rows.where("flown").groupBy(*place).agg(F.min(named).alias("flight"))
    flight = ["t_flight_date", "airline_id", "flight_num", "crs_dep_time"]
    cancelled = rows.where("cancelled").select(*place, F.struct(*flight).alias("cancelled")).distinct()
    later = Window.partitionBy("origin", "dest").orderBy(F.desc("leaves")).rangeBetween(Window.unboundedPreceding, -1)
    line = flown.unionByName(cancelled, allowMissingColumns=True)
    found = line.withColumn("next", F.last("flight", ignorenulls=True).over(later)).where("cancelled IS NOT NULL")
    return found.select(
        F.col("cancelled.t_flight_date").alias("flight_date"),
        "cancelled.airline_id",
        "cancelled.flight_num",
        "origin",
        "dest",
        "cancelled.crs_dep_time",
        F.col("next.airline_id").alias("next_airline_id"),
        F.col("next.flight_num").alias("next_flight_num"),
        (F.col("next.leaves") - F.col("leaves")).alias("wait_minutes"),
    )


def next_flight_after_cancellation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_flight_after_cancellation(read_ontime(spark, tables_dir))


def earliest_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earliest_arrivals(read_ontime(spark, tables_dir))


def _minutes_sql(column: str) -> str:
    value = q.hhmm(column)
    return f"(CASE WHEN {value} % 100 < 60 THEN {value} // 100 * 60 + {value} % 100 END)"


# Reference SQL (DuckDB): every journey, step by step, instead of the fastest ones only.
EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE t AS (
  SELECT DISTINCT t_flight_date AS day, origin, dest, {_minutes_sql('crs_dep_time')} AS leaves, {_minutes_sql('crs_arr_time')} AS clock
  FROM ({q.completed_cte()}) WHERE t_flight_date IS NOT NULL),
l AS (SELECT day, origin, dest, leaves, leaves + (clock - leaves + 1439) % 1440 + 1 AS arrives
      FROM t WHERE leaves IS NOT NULL AND clock IS NOT NULL),
n AS (SELECT day, origin, dest, leaves, arrives FROM l
      UNION ALL SELECT day - 1, origin, dest, leaves + 1440, arrives + 1440 FROM l),
j(day, origin, dest, arrives, legs) AS (
  SELECT day, origin, dest, arrives, 1 FROM l
  UNION
  SELECT j.day, j.origin, n.dest, n.arrives, j.legs + 1
  FROM j JOIN n ON n.day = j.day AND n.origin = j.dest AND n.leaves >= j.arrives + 45)
SELECT day AS flight_date, origin, dest, day + CAST(arrives // 1440 AS INTEGER) AS arrival_date,
       lpad(CAST(arrives % 1440 // 60 AS VARCHAR), 2, '0') || lpad(CAST(arrives % 60 AS VARCHAR), 2, '0') AS arrival_time, legs
FROM (SELECT *, row_number() OVER (PARTITION BY day, origin, dest ORDER BY arrives, legs) AS place FROM j WHERE origin <> dest)
WHERE place = 1
"""

NEXT_FLIGHT_AFTER_CANCELLATION_SQL = f"""
WITH t AS (
  SELECT *, {q.ymd('flight_date')} AS day, {q.hhmm('crs_dep_time')} AS hhmm, {_minutes_sql('crs_dep_time')} AS minutes FROM ontime),
a AS (SELECT *, date_diff('day', DATE '1970-01-01', day) * 1440 + minutes AS leaves FROM t WHERE day IS NOT NULL AND minutes IS NOT NULL),
c AS (SELECT DISTINCT day, airline_id, flight_num, origin, dest, hhmm, leaves FROM a WHERE {q.num('cancelled')} = 1),
f AS (SELECT origin, dest, leaves, airline_id, flight_num FROM ({q.completed_cte('a')})
      QUALIFY row_number() OVER (PARTITION BY origin, dest, leaves ORDER BY airline_id, TRY_CAST(flight_num AS INTEGER)) = 1)
SELECT c.day AS flight_date, c.airline_id, c.flight_num, c.origin, c.dest, c.hhmm AS crs_dep_time,
       f.airline_id AS next_airline_id, f.flight_num AS next_flight_num, f.leaves - c.leaves AS wait_minutes
FROM c ASOF LEFT JOIN f ON c.origin = f.origin AND c.dest = f.dest AND c.leaves < f.leaves
"""

"""Punctuality questions: which carriers, destinations, weekdays and hours are on time.

"On time" always means a late flag (``dep_del15`` or ``arr_del15``) of 0; the
flags come with the data and are never derived from minutes. Batch rankings
score a group by the truncated percentage of on-time flights; carrier means
``airline_id``.

Every question aggregates first (partial aggregation on the map side, so a
hot hub or carrier costs one partial row per task) and ranks afterwards over
the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import normalise_code
from contrail.operators.cleaning import completed, completed_flights, is_completed, typed_view
from contrail.operators.endpoints import airport_endpoints
from contrail.operators.metrics import late_pct, on_time_pct, on_time_ratio
from contrail.operators.ranking import top_n, top_n_per_group
from contrail.plans import sqltext as q
from contrail.plans.stores import (
    CARRIERS_BY_ORIGIN_TABLE,
    CARRIERS_BY_ROUTE_TABLE,
    DESTINATIONS_BY_ORIGIN_TABLE,
    store_result,
)
from contrail.scratch import saved
from contrail.sources.tables import read_ontime


# --------------------------------------------------------------------------
# Global rankings
# --------------------------------------------------------------------------


def top_airports_by_flights(ontime: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest airports by flights departing or arriving, all rows counted."""
    ends = airport_endpoints(ontime, normalise_code("origin"), normalise_code("dest"))
    counts = ends.groupBy("airport").agg(F.count(F.lit(1)).alias("flights"))
    return top_n(counts, [F.desc("flights"), F.desc("airport")], n).select("airport", "flights", "rank")


def top_carriers_on_time(ontime: DataFrame, n: int = 10, carrier_col: str = "airline_id") -> DataFrame:
    """The ``n`` carriers with the highest on-time arrival percentage, all rows.

    A carrier with only null flags has a null percentage and ranks last.
    ``carrier_col`` names the carrier identity (airline id by default).
    """
    typed = typed_view(ontime).select(F.col(carrier_col).alias("carrier"), "t_arr_del15")
    scores = typed.groupBy("carrier").agg(on_time_pct("t_arr_del15").alias("on_time_pct"))
    return top_n(scores, [F.desc_nulls_last("on_time_pct"), F.asc("carrier")], n).select(
        "carrier", "on_time_pct", "rank"
    )


def most_delayed_carriers(ontime: DataFrame, n: int = 10, carrier_col: str = "airline_id") -> DataFrame:
    """The ``n`` carriers with the highest integer percentage of late arrivals.

    Rows without an arrival flag are discarded first; no completed-flight
    filter applies.
    """
    typed = typed_view(ontime).select(F.col(carrier_col).alias("carrier"), "t_arr_del15")
    scores = (
        typed.where(F.col("t_arr_del15").isNotNull())
        .groupBy("carrier")
        .agg(late_pct("t_arr_del15").alias("late_pct"))
    )
    return top_n(scores, [F.desc("late_pct"), F.desc("carrier")], n).select("carrier", "late_pct", "rank")


def rank_weekdays(ontime: DataFrame) -> DataFrame:
    """ISO days of the week (Monday 1) ranked by on-time arrival ratio of completed flights."""
    flights = completed(ontime).where(F.col("t_flight_date").isNotNull())
    days = flights.groupBy((F.weekday("t_flight_date") + 1).alias("weekday")).agg(
        on_time_ratio("t_arr_del15").alias("on_time_ratio")
    )
    return top_n(days, [F.desc("on_time_ratio"), F.asc("weekday")], 7).select(
        "weekday", "on_time_ratio", "rank"
    )


# --------------------------------------------------------------------------
# Per-group rankings (stored for lookup)
# --------------------------------------------------------------------------


def _score(flag: str, metric: str):
    """The group score: truncated percentage (``pct``) or exact on-time ratio (``ratio``)."""
    if metric == "pct":
        return on_time_pct(flag).alias("on_time_pct"), "on_time_pct"
    if metric == "ratio":
        return on_time_ratio(flag).alias("on_time_ratio"), "on_time_ratio"
    raise ValueError(f"unknown metric {metric!r}; use 'pct' or 'ratio'")


def top_carriers_by_origin(
    ontime: DataFrame, n: int = 10, carrier_col: str = "airline_id", metric: str = "pct"
) -> DataFrame:
    """Per origin, the ``n`` carriers with the best on-time departure score.

    ``metric="pct"`` scores by the truncated percentage (ties are common and
    broken by carrier); ``"ratio"`` by the exact ratio, as the streams do.
    """
    score, name = _score("t_dep_del15", metric)
    scores = completed(ontime).groupBy("origin", F.col(carrier_col).alias("carrier")).agg(score)
    ranked = top_n_per_group(scores, ["origin"], [F.desc(name), F.asc("carrier")], n)
    return ranked.select("origin", "carrier", name, "rank")


def top_destinations_by_origin(ontime: DataFrame, n: int = 10, metric: str = "pct") -> DataFrame:
    """Per origin, the ``n`` destinations with the best on-time departure score (see ``metric``)."""
    score, name = _score("t_dep_del15", metric)
    scores = completed(ontime).groupBy("origin", "dest").agg(score)
    ranked = top_n_per_group(scores, ["origin"], [F.desc(name), F.asc("dest")], n)
    return ranked.select("origin", "dest", name, "rank")


def top_carriers_by_route(
    ontime: DataFrame, n: int = 10, carrier_col: str = "airline_id", metric: str = "pct", flag: str = "arr_del15"
) -> DataFrame:
    """Per directed route, the ``n`` carriers with the best on-time score.

    Scored on arrivals by default; ``flag="dep_del15"`` scores departures.
    """
    score, name = _score(f"t_{flag}", metric)
    scores = completed(ontime).groupBy("origin", "dest", F.col(carrier_col).alias("carrier")).agg(score)
    ranked = top_n_per_group(scores, ["origin", "dest"], [F.desc(name), F.asc("carrier")], n)
    return ranked.select("origin", "dest", "carrier", name, "rank")


def per_group_rankings(ontime: DataFrame, n: int = 10, carrier_col: str = "airline_id") -> dict[str, DataFrame]:
    """The three per-group rankings from one scan of the flights.

    Flags are summed once per (origin, dest, carrier), and the other two
    groupings add up those few rows.
    """
    sums = saved(
        completed(ontime).groupBy("origin", "dest", F.col(carrier_col).alias("carrier")).agg(
            F.count(F.lit(1)).alias("flights"), F.sum("t_dep_del15").alias("dep"), F.sum("t_arr_del15").alias("arr")
        )
    )

    def ranked(group: list[str], member: str, late: str) -> DataFrame:
        share = F.sum(late) / F.sum("flights")
        scores = sums.groupBy(*group, member).agg(((F.lit(1.0) - share) * F.lit(100.0)).cast("int").alias("on_time_pct"))
        best = top_n_per_group(scores, group, [F.desc("on_time_pct"), F.asc(member)], n)
        return best.select(*group, member, "on_time_pct", "rank")

    return {
        CARRIERS_BY_ORIGIN_TABLE: ranked(["origin"], "carrier", "dep"),
        DESTINATIONS_BY_ORIGIN_TABLE: ranked(["origin"], "dest", "dep"),
        CARRIERS_BY_ROUTE_TABLE: ranked(["origin", "dest"], "carrier", "arr"),
    }


def busiest_origins(ontime: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` codes most often seen as origin (ties by code ascending)."""
    counts = ontime.groupBy("origin").count()
    return counts.orderBy(F.desc("count"), F.asc("origin")).limit(k).select("origin")


def busiest_routes(ontime: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent (origin, dest) pairs (ties by origin, then dest)."""
    counts = ontime.groupBy("origin", "dest").count()
    return counts.orderBy(F.desc("count"), F.asc("origin"), F.asc("dest")).limit(k).select("origin", "dest")


def top_destinations_for_airports(
    ontime: DataFrame, airports: Sequence[str] | None = None, n: int = 10
) -> DataFrame:
    """``top_destinations_by_origin`` restricted to listed airports.

    The list (given, or the three busiest origins, which are computed and
    brought back as three codes) is short, so it becomes an ``IN`` filter
    that reaches the Parquet scan before any aggregation.
    """
    if airports is None:
        codes = [r["origin"] for r in busiest_origins(ontime).collect()]
    else:
        codes = sorted({a.strip().upper() for a in airports if a is not None})
    return top_destinations_by_origin(ontime.where(F.col("origin").isin(codes)), n)


def top_carriers_for_routes(
    ontime: DataFrame, routes: Sequence[tuple[str, str]] | None = None, n: int = 10
) -> DataFrame:
    """``top_carriers_by_route`` restricted to listed routes (default: the three busiest).

    Origins and destinations of the short list filter the scan with ``IN``;
    the exact pairs then select the routes through a broadcast of the list.
    """
    spark = ontime.sparkSession
    if routes is None:
        pairs = [(r["origin"], r["dest"]) for r in busiest_routes(ontime).collect()]
    else:
        pairs = sorted({(o.strip().upper(), d.strip().upper()) for o, d in routes})
    listed = spark.createDataFrame(pairs, "origin string, dest string")
    coarse = ontime.where(F.col("origin").isin([o for o, _ in pairs]) & F.col("dest").isin([d for _, d in pairs]))
    subset = coarse.join(F.broadcast(listed), ["origin", "dest"], "left_semi")
    return top_carriers_by_route(subset, n)


# --------------------------------------------------------------------------
# Summaries
# --------------------------------------------------------------------------


def mean_arrival_delay_by_route(ontime: DataFrame) -> DataFrame:
    """Mean signed arrival delay of completed flights per directed route."""
    return (
        completed(ontime)
        .groupBy("origin", "dest")
        .agg(F.avg("t_arr_delay").alias("mean_arr_delay"), F.count("t_arr_delay").alias("flights"))
    )


def on_time_by_departure_hour(ontime: DataFrame) -> DataFrame:
    """Completed flights and on-time departure share per origin and scheduled hour."""
    flights = completed(ontime).where(F.col("t_hhmm").isNotNull())
    return flights.groupBy("origin", F.floor(F.col("t_hhmm") / 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), on_time_ratio("t_dep_del15").alias("on_time_ratio")
    )


def late_arrival_by_route_and_hour(ontime: DataFrame) -> DataFrame:
    """Completed flights and late-arrival share per directed route and scheduled departure hour.

    Finer than the per-airport hour view: it shows at which hours a given
    route runs late. Flights need a valid ``hhmm`` departure; the hour is
    its value divided by 100, rounded down (2400 gives 24).
    """
    flights = completed(ontime).where(F.col("t_hhmm").isNotNull())
    return flights.groupBy("origin", "dest", F.floor(F.col("t_hhmm") / 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("t_arr_del15").alias("late_share")
    )


def carrier_on_time_by_month(ontime: DataFrame) -> DataFrame:
    """On-time arrival ratio of completed flights per carrier (airline_id) and month."""
    flights = completed(ontime).where(F.col("t_flight_date").isNotNull())
    return flights.groupBy(
        F.col("airline_id").alias("carrier"), F.date_format("t_flight_date", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("flights"), on_time_ratio("t_arr_del15").alias("on_time_ratio"))


def route_on_time_by_month(ontime: DataFrame) -> DataFrame:
    """Completed flights, on-time arrival ratio and mean arrival delay per route and month.

    The month-by-month trend of each directed route; months are ``yyyy-MM``
    of the flight date (rows without a real date are left out).
    """
    flights = completed(ontime).where(F.col("t_flight_date").isNotNull())
    return flights.groupBy("origin", "dest", F.date_format("t_flight_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        on_time_ratio("t_arr_del15").alias("on_time_ratio"),
        F.avg("t_arr_delay").alias("mean_arr_delay"),
    )


def route_delay_summary(ontime: DataFrame) -> DataFrame:
    """Scheduled, cancelled, diverted, completed and on-time flights and arrival delay per route."""
    t = typed_view(ontime)
    done = is_completed()
    delay = F.when(done, F.col("t_arr_delay"))
    return t.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("t_cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("t_diverted") == 1).alias("diverted"),
        F.count_if(done).alias("completed"),
        F.count_if(done & (F.col("t_arr_del15") == 0)).alias("on_time"),
        F.avg(delay).alias("mean_arr_delay"),
        F.max(delay).alias("max_arr_delay"),
    )


def _tagged(tag: str, k1: str, k2: str | None = None):
    second = F.col(k2) if k2 else F.lit(None).cast("string")
    return F.struct(F.lit(tag).alias("tag"), F.col(k1).alias("k1"), second.alias("k2"))


def count_distinct_keys(ontime: DataFrame) -> DataFrame:
    """Distinct airports, carriers and directed routes over all rows, text compared exactly.

    The three key kinds are tagged into one column set and de-duplicated by a
    single aggregation (partial on the map side), then counted per tag: one
    pass, no per-kind scans and no joins.
    """
    tagged = ontime.select(
        F.inline(
            F.array(
                _tagged("a", "origin"),
                _tagged("a", "dest"),
                _tagged("c", "unique_carrier"),
                _tagged("r", "origin", "dest"),
            )
        )
    )
    keys = tagged.where(F.col("k1").isNotNull() & ((F.col("tag") != "r") | F.col("k2").isNotNull()))
    distinct = keys.select("tag", "k1", "k2").distinct()
    return distinct.agg(
        F.count_if(F.col("tag") == "a").alias("airports"),
        F.count_if(F.col("tag") == "c").alias("carriers"),
        F.count_if(F.col("tag") == "r").alias("routes"),
    )


# --------------------------------------------------------------------------
# Jobs over the landed tables
# --------------------------------------------------------------------------

def completed_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed_flights(read_ontime(spark, tables_dir))


def top_airports_by_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_airports_by_flights(read_ontime(spark, tables_dir))


def top_carriers_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_carriers_on_time(read_ontime(spark, tables_dir))


def most_delayed_carriers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_delayed_carriers(read_ontime(spark, tables_dir))


def rank_weekdays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_weekdays(read_ontime(spark, tables_dir))


def top_carriers_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank carriers per origin and store them for lookup."""
    rows = top_carriers_by_origin(read_ontime(spark, tables_dir))
    return store_result(spark, tables_dir, CARRIERS_BY_ORIGIN_TABLE, rows)


def top_destinations_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank destinations per origin and store them for lookup."""
    rows = top_destinations_by_origin(read_ontime(spark, tables_dir))
    return store_result(spark, tables_dir, DESTINATIONS_BY_ORIGIN_TABLE, rows)


def top_carriers_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank carriers per route and store them for lookup."""
    rows = top_carriers_by_route(read_ontime(spark, tables_dir))
    return store_result(spark, tables_dir, CARRIERS_BY_ROUTE_TABLE, rows)


def top_destinations_for_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_destinations_for_airports(read_ontime(spark, tables_dir))


def top_carriers_for_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_carriers_for_routes(read_ontime(spark, tables_dir))


def mean_arrival_delay_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_arrival_delay_by_route(read_ontime(spark, tables_dir))


def on_time_by_departure_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_by_departure_hour(read_ontime(spark, tables_dir))


def late_arrival_by_route_and_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_by_route_and_hour(read_ontime(spark, tables_dir))


def carrier_on_time_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_on_time_by_month(read_ontime(spark, tables_dir))


def route_delay_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_delay_summary(read_ontime(spark, tables_dir))


def route_on_time_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_on_time_by_month(read_ontime(spark, tables_dir))


def count_distinct_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_keys(read_ontime(spark, tables_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results
# --------------------------------------------------------------------------

COMPLETED = q.completed_cte()

COMPLETED_FLIGHTS_SQL = f"""
SELECT t_flight_date AS flight_date, unique_carrier, airline_id, carrier, flight_num, origin, dest,
       CASE WHEN regexp_full_match(crs_dep_time, '[0-9]+') THEN TRY_CAST(crs_dep_time AS INTEGER) END AS crs_dep_time,
       t_dep_del15 AS dep_del15, t_arr_delay AS arr_delay, t_arr_del15 AS arr_del15
FROM ({COMPLETED})
"""

TOP_AIRPORTS_BY_FLIGHTS_SQL = f"""
WITH ends AS (
  SELECT {q.code('origin')} AS airport FROM ontime
  UNION ALL SELECT {q.code('dest')} FROM ontime),
counts AS (SELECT airport, COUNT(*) AS flights FROM ends GROUP BY airport)
SELECT airport, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY flights DESC, airport DESC) AS rank FROM counts)
WHERE rank <= 10
"""

TOP_CARRIERS_ON_TIME_SQL = f"""
WITH s AS (SELECT airline_id AS carrier, {q.pct(q.num('arr_del15'))} AS on_time_pct
           FROM ontime GROUP BY airline_id)
SELECT carrier, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY on_time_pct DESC NULLS LAST, carrier) AS rank FROM s)
WHERE rank <= 10
"""

MOST_DELAYED_CARRIERS_SQL = f"""
WITH t AS (SELECT airline_id AS carrier, {q.num('arr_del15')} AS f FROM ontime),
s AS (SELECT carrier, CAST(floor(100 * count(*) FILTER (WHERE f > 0) / count(*)) AS INTEGER) AS late_pct
      FROM t WHERE f IS NOT NULL GROUP BY carrier)
SELECT carrier, late_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY late_pct DESC, carrier DESC) AS rank FROM s)
WHERE rank <= 10
"""

RANK_WEEKDAYS_SQL = f"""
WITH s AS (SELECT CAST(isodow(t_flight_date) AS INTEGER) AS weekday, 1 - AVG(t_arr_del15) AS on_time_ratio
           FROM ({COMPLETED}) WHERE t_flight_date IS NOT NULL GROUP BY 1)
SELECT weekday, on_time_ratio, CAST(row_number() OVER (ORDER BY on_time_ratio DESC, weekday) AS INTEGER) AS rank
FROM s
"""

TOP_CARRIERS_BY_ORIGIN_SQL = f"""
WITH s AS (SELECT origin, airline_id AS carrier, {q.pct('t_dep_del15')} AS on_time_pct
           FROM ({COMPLETED}) GROUP BY origin, airline_id)
SELECT origin, carrier, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY on_time_pct DESC, carrier) AS rank FROM s)
WHERE rank <= 10
"""

TOP_DESTINATIONS_BY_ORIGIN_SQL = f"""
WITH s AS (SELECT origin, dest, {q.pct('t_dep_del15')} AS on_time_pct
           FROM ({COMPLETED}) GROUP BY origin, dest)
SELECT origin, dest, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY on_time_pct DESC, dest) AS rank FROM s)
WHERE rank <= 10
"""

TOP_CARRIERS_BY_ROUTE_SQL = f"""
WITH s AS (SELECT origin, dest, airline_id AS carrier, {q.pct('t_arr_del15')} AS on_time_pct
           FROM ({COMPLETED}) GROUP BY origin, dest, airline_id)
SELECT origin, dest, carrier, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY on_time_pct DESC, carrier) AS rank FROM s)
WHERE rank <= 10
"""

TOP_DESTINATIONS_FOR_AIRPORTS_SQL = f"""
WITH listed AS (SELECT origin FROM ontime GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 3),
s AS (SELECT origin, dest, {q.pct('t_dep_del15')} AS on_time_pct
      FROM ({COMPLETED}) WHERE origin IN (SELECT origin FROM listed) GROUP BY origin, dest)
SELECT origin, dest, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY on_time_pct DESC, dest) AS rank FROM s)
WHERE rank <= 10
"""

TOP_CARRIERS_FOR_ROUTES_SQL = f"""
WITH listed AS (SELECT origin, dest FROM ontime GROUP BY origin, dest ORDER BY count(*) DESC, origin, dest LIMIT 3),
s AS (SELECT c.origin, c.dest, c.airline_id AS carrier, {q.pct('t_arr_del15')} AS on_time_pct
      FROM ({COMPLETED}) c JOIN listed l ON c.origin = l.origin AND c.dest = l.dest
      GROUP BY c.origin, c.dest, c.airline_id)
SELECT origin, dest, carrier, on_time_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY on_time_pct DESC, carrier) AS rank FROM s)
WHERE rank <= 10
"""

MEAN_ARRIVAL_DELAY_BY_ROUTE_SQL = f"""
SELECT origin, dest, AVG(t_arr_delay) AS mean_arr_delay, COUNT(t_arr_delay) AS flights
FROM ({COMPLETED}) GROUP BY origin, dest
"""

ON_TIME_BY_DEPARTURE_HOUR_SQL = f"""
SELECT origin, CAST(t_hhmm // 100 AS INTEGER) AS hour, COUNT(*) AS flights, 1 - AVG(t_dep_del15) AS on_time_ratio
FROM ({COMPLETED}) WHERE t_hhmm IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_BY_ROUTE_AND_HOUR_SQL = f"""
SELECT origin, dest, CAST(t_hhmm // 100 AS INTEGER) AS hour, COUNT(*) AS flights, AVG(t_arr_del15) AS late_share
FROM ({COMPLETED}) WHERE t_hhmm IS NOT NULL GROUP BY 1, 2, 3
"""

CARRIER_ON_TIME_BY_MONTH_SQL = f"""
SELECT airline_id AS carrier, strftime(t_flight_date, '%Y-%m') AS month, COUNT(*) AS flights,
       1 - AVG(t_arr_del15) AS on_time_ratio
FROM ({COMPLETED}) WHERE t_flight_date IS NOT NULL GROUP BY 1, 2
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT origin, dest, {q.num('cancelled')} AS c, {q.num('diverted')} AS d,
         {q.num('dep_del15')} AS f1, {q.num('arr_del15')} AS f2, {q.num('arr_delay')} AS delay
  FROM ontime),
u AS (SELECT *, (c = 0 AND d = 0 AND f1 IS NOT NULL AND f2 IS NOT NULL) IS TRUE AS done FROM t)
SELECT origin, dest, COUNT(*) AS scheduled,
       COUNT(*) FILTER (WHERE c = 1) AS cancelled, COUNT(*) FILTER (WHERE d = 1) AS diverted,
       COUNT(*) FILTER (WHERE done) AS completed, COUNT(*) FILTER (WHERE done AND f2 = 0) AS on_time,
       AVG(delay) FILTER (WHERE done) AS mean_arr_delay, MAX(delay) FILTER (WHERE done) AS max_arr_delay
FROM u GROUP BY origin, dest
"""

ROUTE_ON_TIME_BY_MONTH_SQL = f"""
SELECT origin, dest, strftime(t_flight_date, '%Y-%m') AS month, COUNT(*) AS flights,
       1 - AVG(t_arr_del15) AS on_time_ratio, AVG(t_arr_delay) AS mean_arr_delay
FROM ({COMPLETED}) WHERE t_flight_date IS NOT NULL GROUP BY 1, 2, 3
"""

COUNT_DISTINCT_KEYS_SQL = """
SELECT (SELECT COUNT(DISTINCT a) FROM (SELECT origin AS a FROM ontime UNION ALL SELECT dest FROM ontime)) AS airports,
       (SELECT COUNT(DISTINCT unique_carrier) FROM ontime) AS carriers,
       (SELECT COUNT(*) FROM (SELECT DISTINCT origin, dest FROM ontime WHERE origin IS NOT NULL AND dest IS NOT NULL)) AS routes
"""

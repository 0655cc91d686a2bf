"""Live flight reports: they arrive late, repeated and out of order, and days close in the end.

A report counts until the third day after its departure; what arrives later is
dropped and counted. As reports are read in the order they were received, this
also tells when nothing can change a day any more and its state can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.ranking import top_n_per_group
from contrail.sinks.stored import PartitionedTable
from contrail.sources.tables import REPORTS
from contrail.streaming.flights import LandedRun
from contrail.streaming.jobs import start_batches

OPEN_DAYS = 3

DAILY_FLIGHTS = "day date, airport string, flights long"
DAILY_BOARD = f"{DAILY_FLIGHTS}, rank int"

AHEAD_HOURS = 3
HOURLY_DEPARTURES = (
    "day date, hour {kind}, airport string, inbound long, inbound_late long, outbound long, outbound_late long"
)


def _plausible() -> Column:
    return F.coalesce(F.col("departed_at") <= F.col("received_at"), F.lit(False))


def _too_late(open_days: int) -> Column:
    return F.datediff("received_at", "departed_at") >= open_days


def usable_reports(stream: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Reports with a possible departure that came in time; the others are counted as ``report_quality``."""
    late = F.count_if(_plausible() & _too_late(open_days)).alias("too_late")
    seen = stream.observe("report_quality", F.count(F.lit(1)).alias("reports"), late)
    return seen.where(_plausible() & ~_too_late(open_days))


def start_daily_top_airports(
    stream: DataFrame, counts: PartitionedTable, board: PartitionedTable, checkpoint: str, n: int = 10, **trigger
) -> StreamingQuery:
    """The ``n`` busiest airports of every day of departure, from distinct flights.

    ``counts`` keeps every airport's flights by day, ``board`` the leaderboards.
    A day's running state is let go when its last report can no longer come:
    the watermark follows the newest day and trails it by the open days.
    """
    closes_at = (F.to_date("departed_at") + OPEN_DAYS).cast("timestamp")
    flights = (
        usable_reports(stream)
        .select("flight_id", "origin", "dest", closes_at.alias("closes_at"))
        .withWatermark("closes_at", f"{OPEN_DAYS} days")
        .dropDuplicates(["flight_id", "origin", "dest", "closes_at"])
    )
    ends = flights.select("closes_at", F.explode(F.array("origin", "dest")).alias("airport"))
    totals = ends.groupBy("closes_at", "airport").agg(F.count(F.lit(1)).alias("flights"))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        day = F.date_sub(F.to_date("closes_at"), OPEN_DAYS).alias("day")
        changed = changed.select(day, "airport", "flights").persist()
        counts.upsert(changed, ["day", "airport"])
        today = counts.read().join(F.broadcast(changed.select("day").distinct()), "day", "left_semi")
        ranked = top_n_per_group(today, ["day"], [F.desc("flights"), F.desc("airport")], n)
        board.replace(ranked.select("day", "airport", "flights", "rank"))
        changed.unpersist()

    return start_batches(totals, checkpoint, per_batch, mode="update", **trigger)


def start_delay_spread(stream: DataFrame, counts: PartitionedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Departures to and from every airport by clock hour, and how many of them left late.

    Each departure counts once, and hours are let go as days are in :func:`start_daily_top_airports`.
    """
    kind = stream.schema["departed_at"].dataType
    flight = ["flight_id", "origin", "dest", "departed_at", "dep_del15", "closes_at"]
    closes_at = (F.to_date("departed_at") + OPEN_DAYS).cast("timestamp").alias("closes_at")
    departures = (
        usable_reports(stream)
        .where("dep_del15 IS NOT NULL")
        .select(*flight[:-1], closes_at)
        .withWatermark("closes_at", f"{OPEN_DAYS} days")
        .dropDuplicates(flight)
    )
    ends = F.array(
        F.struct(F.col("dest").alias("airport"), F.lit(True).alias("inbound")),
        F.struct(F.col("origin").alias("airport"), F.lit(False).alias("inbound")),
    )
    late = F.col("dep_del15") == 1
    hours = (
        departures.select("closes_at", "dep_del15", F.date_trunc("hour", "departed_at").cast(kind).alias("hour"), F.inline(ends))
        .groupBy("closes_at", "hour", "airport")
        .agg(
            F.count_if("inbound").alias("inbound"),
            F.count_if(F.col("inbound") & late).alias("inbound_late"),
            F.count_if(~F.col("inbound")).alias("outbound"),
            F.count_if(~F.col("inbound") & late).alias("outbound_late"),
        )
    )

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        day = F.date_sub(F.to_date("closes_at"), OPEN_DAYS)
        counts.upsert(changed.withColumn("day", day), ["hour", "airport"])

    return start_batches(hours, checkpoint, per_batch, mode="update", **trigger)


def delay_spread(counts: DataFrame, ahead: int = AHEAD_HOURS) -> DataFrame:
    """Per airport and hour with departures towards it, these and the departures from it in the hours after."""
    number = F.floor(F.unix_seconds(F.col("hour").cast("timestamp")) / 3_600)
    following = Window.partitionBy("airport").orderBy(number).rangeBetween(1, ahead)
    later = [F.coalesce(F.sum(name).over(following), F.lit(0)).alias(name) for name in ("outbound", "outbound_late")]
    return counts.select("airport", "hour", "inbound", "inbound_late", *later).where("inbound > 0")


def stream_delay_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late departures spread from airport to airport, after the last landed report."""
    run = LandedRun(spark, tables_dir, REPORTS)
    kind = run.stream().schema["departed_at"].dataType.simpleString()
    counts = run.partitioned("hours", HOURLY_DEPARTURES.format(kind=kind), "day")
    run.catch_up(lambda: start_delay_spread(run.stream(), counts, run.checkpoint))
    return delay_spread(counts.read())


def stream_daily_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboards of all days of departure after the last landed report."""
    run = LandedRun(spark, tables_dir, REPORTS)
    counts, board = run.partitioned("flights_by_day", DAILY_FLIGHTS, "day"), run.partitioned("board", DAILY_BOARD, "day")
    run.catch_up(lambda: start_daily_top_airports(run.stream(), counts, board, run.checkpoint))
    return board.read()


# Reference SQL (DuckDB)
_USABLE = "departed_at <= received_at AND date_diff('day', CAST(departed_at AS DATE), CAST(received_at AS DATE)) < 3"

STREAM_DAILY_TOP_AIRPORTS_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, CAST(departed_at AS DATE) AS day, origin, dest FROM flight_reports WHERE {_USABLE}),
c AS (SELECT day, airport, COUNT(*) AS flights FROM (SELECT day, origin AS airport FROM f UNION ALL SELECT day, dest FROM f) GROUP BY ALL)
SELECT day, airport, flights, CAST(place AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY flights DESC, airport DESC) AS place FROM c) WHERE place <= 10
"""

STREAM_DELAY_SPREAD_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, origin, dest, departed_at, dep_del15 FROM flight_reports
           WHERE {_USABLE} AND dep_del15 IS NOT NULL),
i AS (SELECT dest AS airport, date_trunc('hour', departed_at) AS hour, COUNT(*) AS inbound,
             COUNT(*) FILTER (dep_del15 = 1) AS inbound_late FROM f GROUP BY ALL)
SELECT i.*, COUNT(o.origin) AS outbound, COUNT(o.origin) FILTER (o.dep_del15 = 1) AS outbound_late
FROM i LEFT JOIN f o ON o.origin = i.airport AND date_trunc('hour', o.departed_at) > i.hour
                    AND date_trunc('hour', o.departed_at) <= i.hour + INTERVAL 3 HOUR
GROUP BY ALL
"""

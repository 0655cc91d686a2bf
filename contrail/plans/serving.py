"""Serving: refresh the four lookup tables and answer users' lookups from them.

Refreshing replaces whole tables (readers never see a mix); lookups join the
requests with the current ones. Requests are
normalised (trimmed, upper-cased codes; strict ``dd/MM/yyyy`` dates) before
matching. Every request is answered by exactly one of the answer jobs or
listed as unanswerable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import normalise_code, strict_date_dmy
from contrail.operators.cleaning import completed
from contrail.operators.ranking import top_n_per_group
from contrail.plans import itineraries, punctuality
from contrail.plans import sqltext as q
from contrail.plans.stores import (
    CARRIERS_BY_ORIGIN_TABLE,
    CARRIERS_BY_ROUTE_TABLE,
    DESTINATIONS_BY_ORIGIN_TABLE,
    ITINERARIES_TABLE,
    store_result,
    stored_table,
)
from contrail.scratch import saved
from contrail.session import work_path
from contrail.sinks.files import file_states, input_stamp
from contrail.sinks.stored import PartitionedTable, WholeTable
from contrail.sources.tables import LOOKUPS, ONTIME, read_ontime, read_table, table_path

SERVING_TABLES = (CARRIERS_BY_ORIGIN_TABLE, DESTINATIONS_BY_ORIGIN_TABLE, CARRIERS_BY_ROUTE_TABLE, ITINERARIES_TABLE)


def serving_results(ontime: DataFrame) -> dict[str, DataFrame]:
    """The content of each serving table, computed from the landed flights."""
    return {
        **punctuality.per_group_rankings(ontime),
        ITINERARIES_TABLE: itineraries.best_two_leg_itineraries(ontime),
    }


def refresh_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the four serving tables from the on-time data and store them whole.

    Returns one row per table with the number of rows it holds afterwards.
    """
    ontime = read_ontime(spark, tables_dir)
    counts = []
    for name, rows in serving_results(ontime).items():
        stored = store_result(spark, tables_dir, name, rows)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def current_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The serving tables, refreshed when the on-time data has changed since they were built."""
    tables = {name: stored_table(spark, tables_dir, name) for name in SERVING_TABLES}
    stamp = input_stamp(spark, table_path(tables_dir, ONTIME))
    if any(t.built_from() != stamp for t in tables.values()):
        refresh_serving_tables(spark, tables_dir)
    return {name: t.read() for name, t in tables.items()}


def normalised_requests(requests: DataFrame) -> DataFrame:
    """Requests with trimmed upper-case codes and the parsed travel date."""
    return requests.select(
        "request_id",
        "kind",
        normalise_code("origin").alias("x"),
        normalise_code("dest").alias("y"),
        normalise_code("second_dest").alias("z"),
        F.date_format(strict_date_dmy("travel_date"), "dd/MM/yyyy").alias("day"),
    )


def answer_ranking_lookups(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Ranking lookups (carriers or destinations of an airport, carriers of a route)."""
    r = normalised_requests(requests)
    by_origin = (
        r.where(F.col("kind") == "carriers_by_origin")
        .join(tables[CARRIERS_BY_ORIGIN_TABLE], F.col("x") == F.col("origin"))
        .select("request_id", "kind", "rank", F.col("carrier").alias("member"), "on_time_pct")
    )
    dests = (
        r.where(F.col("kind") == "destinations_by_origin")
        .join(tables[DESTINATIONS_BY_ORIGIN_TABLE], F.col("x") == F.col("origin"))
        .select("request_id", "kind", "rank", F.col("dest").alias("member"), "on_time_pct")
    )
    by_route = (
        r.where(F.col("kind") == "carriers_by_route")
        .join(tables[CARRIERS_BY_ROUTE_TABLE], (F.col("x") == F.col("origin")) & (F.col("y") == F.col("dest")))
        .select("request_id", "kind", "rank", F.col("carrier").alias("member"), "on_time_pct")
    )
    return by_origin.unionByName(dests).unionByName(by_route)


def answer_itinerary_lookups(requests: DataFrame, itins: DataFrame) -> DataFrame:
    """Itinerary lookups: the stored itinerary for X, Y, Z and a first-leg date."""
    r = normalised_requests(requests).where((F.col("kind") == "itinerary") & F.col("day").isNotNull())
    cond = (
        (F.col("day") == F.col("flight_date"))
        & (F.col("x") == F.col("first_leg_origin"))
        & (F.col("y") == F.col("first_leg_dest"))
        & (F.col("z") == F.col("second_leg_dest"))
    )
    return r.join(itins, cond).select("request_id", *itineraries.ITINERARY_COLUMNS)


def unanswerable_lookup_requests(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Requests that get no answer row, of any kind."""
    answered = (
        answer_ranking_lookups(requests, tables).select("request_id")
        .unionByName(answer_itinerary_lookups(requests, tables[ITINERARIES_TABLE]).select("request_id"))
    )
    return requests.join(answered, "request_id", "left_anti").select("request_id", "kind")


def answer_ranking_lookups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = current_tables(spark, tables_dir)
    return answer_ranking_lookups(read_table(spark, tables_dir, LOOKUPS), tables)


def answer_itinerary_lookups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = current_tables(spark, tables_dir)
    return answer_itinerary_lookups(read_table(spark, tables_dir, LOOKUPS), tables[ITINERARIES_TABLE])


def unanswerable_lookup_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = current_tables(spark, tables_dir)
    return unanswerable_lookup_requests(read_table(spark, tables_dir, LOOKUPS), tables)


# --------------------------------------------------------------------------
# Incremental refresh of the per-airport carrier ranking
# --------------------------------------------------------------------------


def carrier_origin_sums(ontime: DataFrame) -> DataFrame:
    """Per (origin, carrier): completed flights and the sum of their departure flags."""
    return completed(ontime).groupBy("origin", F.col("airline_id").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("t_dep_del15").cast("bigint").alias("late")
    )


def rank_carrier_sums(sums: DataFrame, n: int = 10) -> DataFrame:
    """Rank carriers per origin from their sums, as ``top_carriers_by_origin`` does."""
    mean = F.col("late") / F.col("flights")
    scored = sums.select("origin", "carrier", ((F.lit(1.0) - mean) * F.lit(100.0)).cast("int").alias("on_time_pct"))
    return top_n_per_group(scored, ["origin"], [F.desc("on_time_pct"), F.asc("carrier")], n).select(
        "origin", "carrier", "on_time_pct", "rank"
    )


def _digest(states: list[tuple[int, str, int]]) -> str:
    return hashlib.sha1(repr(states).encode()).hexdigest()[:16]


class IncrementalCarrierRanking:
    """Per-airport carrier ranking kept current from newly loaded rows.

    It stores running sums per (origin, carrier), and the ranking with a
    partition per origin, of which only changed ones are written. More rows may
    still arrive with the newest load time, so the sums cover only what was
    loaded before it. That time is part of the name under which the sums are
    stored, and the next update reads the rows from it on again. A job lost
    half-way is simply redone and never counts a row twice.

    The files behind the sums are remembered too. New deliveries come as newer
    files; if an older file has changed or is gone, the history was replaced, and
    the ranking is built anew.
    """

    TIME = "yyyy_MM_dd_HH_mm_ss_SSSSSS"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sums = WholeTable(spark, f"{path}/sums")
        self.ranking = PartitionedTable(
            spark, f"{path}/ranking", "origin string, carrier string, on_time_pct int, rank int", "origin"
        )

    def summed_until(self, states: list[tuple[int, str, int]]) -> str | None:
        """The load time before which all rows are in the sums; None if there are none or the history was replaced."""
        until, files, digest = ((self.sums.built_from() or "") + "--").split("-")[:3]
        return until if until and digest == _digest(states[: int(files)]) else None

    def apply(self, rows: DataFrame) -> None:
        """Bring the ranking up to date with ``rows``, of which only newly loaded ones are read."""
        states = file_states(self.spark, rows)
        since = self.summed_until(states)
        if since is not None:
            rows = rows.where(F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(since), F.lit(self.TIME)))
        newest = rows.agg(F.date_format(F.max("loaded_at"), self.TIME)).first()[0]
        if newest is None and since is not None:
            return
        settled = F.col("loaded_at") < F.to_timestamp_ntz(F.lit(newest), F.lit(self.TIME))
        delta = saved(
            carrier_origin_sums(rows.where(settled)).withColumn("settled", F.lit(True))
            .unionByName(carrier_origin_sums(rows.where(~settled)).withColumn("settled", F.lit(False)))
        )
        closed = delta.where("settled").drop("settled")
        if since is None or since != newest:
            sums = closed if since is None else _added(self.sums.read(), closed)
            self.sums.replace(sums, built_from=f"{newest or ''}-{len(states)}-{_digest(states)}")
        current = _added(self.sums.read(), delta.where("NOT settled").drop("settled"))
        if since is None:
            self.ranking.replace_all(rank_carrier_sums(current))
        else:
            touched = current.join(delta.select("origin").distinct(), "origin", "left_semi")
            self.ranking.replace(rank_carrier_sums(touched))


def _added(sums: DataFrame, more: DataFrame) -> DataFrame:
    both = sums.unionByName(more).groupBy("origin", "carrier")
    return both.agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"))


def incremental_refresh_top_carriers_by_origin(
    spark: SparkSession, tables_dir: str, cutoff: str = "2008-10-01 00:00:00"
) -> DataFrame:
    """Build the ranking from rows loaded before ``cutoff``, then fold in the later loads."""
    ontime = read_ontime(spark, tables_dir)
    state = IncrementalCarrierRanking(spark, work_path(spark, "incremental", tables_dir, "carriers_by_origin"))
    if state.summed_until(file_states(spark, ontime)) is None:
        state.apply(ontime.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")))
    state.apply(ontime)
    return state.ranking.read()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): lookups against the rankings and itineraries the
# serving tables hold (each equal to its query's result).
# --------------------------------------------------------------------------

_REQUESTS = f"""
r AS (SELECT request_id, kind, {q.code('origin')} AS x, {q.code('dest')} AS y, {q.code('second_dest')} AS z,
             CASE WHEN regexp_full_match(travel_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   AND try_strptime(travel_date, '%d/%m/%Y') IS NOT NULL THEN travel_date END AS day
      FROM lookup_requests)"""


def _answers_sql() -> str:
    return f"""WITH
t1 AS ({punctuality.TOP_CARRIERS_BY_ORIGIN_SQL}),
t2 AS ({punctuality.TOP_DESTINATIONS_BY_ORIGIN_SQL}),
t3 AS ({punctuality.TOP_CARRIERS_BY_ROUTE_SQL}),
it AS ({itineraries.BEST_TWO_LEG_ITINERARIES_SQL}),
{_REQUESTS},
ranked AS (
  SELECT r.request_id, r.kind, t1.rank, t1.carrier AS member, t1.on_time_pct
  FROM r JOIN t1 ON r.kind = 'carriers_by_origin' AND r.x = t1.origin
  UNION ALL
  SELECT r.request_id, r.kind, t2.rank, t2.dest, t2.on_time_pct
  FROM r JOIN t2 ON r.kind = 'destinations_by_origin' AND r.x = t2.origin
  UNION ALL
  SELECT r.request_id, r.kind, t3.rank, t3.carrier, t3.on_time_pct
  FROM r JOIN t3 ON r.kind = 'carriers_by_route' AND r.x = t3.origin AND r.y = t3.dest),
itins AS (
  SELECT r.request_id, it.* FROM r JOIN it
    ON r.kind = 'itinerary' AND r.day = it.flight_date AND r.x = it.first_leg_origin
   AND r.y = it.first_leg_dest AND r.z = it.second_leg_dest)"""


ANSWER_RANKING_LOOKUPS_SQL = _answers_sql() + "\nSELECT * FROM ranked\n"

ANSWER_ITINERARY_LOOKUPS_SQL = _answers_sql() + "\nSELECT * FROM itins\n"

UNANSWERABLE_LOOKUP_REQUESTS_SQL = _answers_sql() + """
SELECT request_id, kind FROM lookup_requests
WHERE request_id NOT IN (SELECT request_id FROM ranked UNION SELECT request_id FROM itins)
"""

REFRESH_SERVING_TABLES_SQL = f"""
SELECT 't1g2q1' AS table_name, COUNT(*) AS row_count FROM ({punctuality.TOP_CARRIERS_BY_ORIGIN_SQL})
UNION ALL SELECT 't1g2q2', COUNT(*) FROM ({punctuality.TOP_DESTINATIONS_BY_ORIGIN_SQL})
UNION ALL SELECT 't1g2q3', COUNT(*) FROM ({punctuality.TOP_CARRIERS_BY_ROUTE_SQL})
UNION ALL SELECT 't1g3q2', COUNT(*) FROM ({itineraries.BEST_TWO_LEG_ITINERARIES_SQL})
"""

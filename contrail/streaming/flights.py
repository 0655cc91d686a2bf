"""Streaming questions over the completed-flight topic, run over landed messages.

Each job streams the landed ``flight_messages`` table itself until it has
caught up, is stopped, and is started once more from its checkpoint. State and
result tables of such a run are removed when the program ends; a deployment
gives lasting folders to the functions in :mod:`contrail.streaming.jobs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.scratch import new_folder
from contrail.sinks.stored import PartitionedTable, WholeTable
from contrail.sources.tables import MESSAGES, stream_table
from contrail.streaming import jobs

STARTS = 2


class LandedRun:
    """A streaming job over a landed table, with its checkpoint and result tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, source: str = MESSAGES):
        self.spark = spark
        self.tables_dir = tables_dir
        self.source = source
        self.dir = new_folder(spark)
        self.checkpoint = f"{self.dir}/checkpoint"

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.tables_dir, self.source)

    def table(self, name: str) -> WholeTable:
        return WholeTable(self.spark, f"{self.dir}/{name}")

    def partitioned(self, name: str, schema: str, partition: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.dir}/{name}", schema, partition)

    def catch_up(self, start: Callable[[], StreamingQuery]) -> None:
        """Run the query until nothing is left to read, stop it, and restart it from its checkpoint."""
        for _ in range(STARTS):
            query = start()
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()


def stream_parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages as typed rows, after a restart."""
    run = LandedRun(spark, tables_dir)
    run.catch_up(lambda: jobs.start_parse_messages(run.stream(), run.dir, run.checkpoint))
    return jobs.parsed_messages(spark, run.dir)


def stream_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged messages kept apart for inspection."""
    run = LandedRun(spark, tables_dir)
    run.catch_up(lambda: jobs.start_parse_messages(run.stream(), run.dir, run.checkpoint))
    return jobs.damaged_messages(spark, run.dir)


def stream_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table("top_airports")
    run.catch_up(lambda: jobs.start_top_airports(run.stream(), table, run.checkpoint))
    return table.read()


def stream_top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table("top_carriers")
    run.catch_up(lambda: jobs.start_top_carriers(run.stream(), table, run.checkpoint))
    return table.read()


def _group_board(spark, tables_dir, table_name, group, member, flag, map_name) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table(table_name)
    run.catch_up(
        lambda: jobs.start_group_leaderboard(
            run.stream(), table, run.checkpoint, group, member, flag, map_name
        )
    )
    return table.read().select(*group, map_name)


def stream_top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, map of the ten carriers with the best on-time departure ratio (top_ten_airlines)."""
    return _group_board(spark, tables_dir, "top_ten_airlines", ["origin"], "carrier", "dep_del15", "airlines")


def stream_top_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, map of the ten destinations with the best on-time departure ratio (top_ten_airports)."""
    return _group_board(spark, tables_dir, "top_ten_airports", ["origin"], "dest", "dep_del15", "airports")


def stream_top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, map of the ten carriers with the best on-time arrival ratio (top_ten_airlines_per_xy)."""
    return _group_board(
        spark, tables_dir, "top_ten_airlines_per_xy", ["origin", "dest"], "carrier", "arr_del15", "airlines"
    )


def stream_top_carriers_by_route_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route ranking scored by departure flags instead of arrival flags."""
    return _group_board(
        spark, tables_dir, "top_ten_airlines_per_xy", ["origin", "dest"], "carrier", "dep_del15", "airlines"
    )


def stream_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table("distinct_keys")
    run.catch_up(lambda: jobs.start_distinct_keys(run.stream(), table, run.checkpoint))
    return table.read().select("messages", "airports", "carriers", "routes")


def stream_flights_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table("flights_by_route")
    run.catch_up(lambda: jobs.start_flights_by_route(run.stream(), table, run.checkpoint))
    return table.read()


def approx_stream_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LandedRun(spark, tables_dir)
    table = run.table("summary")
    run.catch_up(lambda: jobs.start_approx_top_airports(run.stream(), table, run.checkpoint))
    return jobs.approx_top_airports(table.read())


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state equals a batch query over all valid messages.
# --------------------------------------------------------------------------

_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_FIELDS = """
WITH s AS (SELECT topic_partition, msg_offset, value,
                  string_split(CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, chr(9)) AS f
           FROM flight_messages),
p AS (SELECT *, (len(f) = 6 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> ''
                 AND regexp_full_match(f[5], {dec}) AND regexp_full_match(f[6], {dec})) IS TRUE AS valid FROM s),
v AS (SELECT topic_partition, msg_offset, f[1] AS unique_carrier, f[2] AS airline_id, f[3] AS origin, f[4] AS dest,
             TRY_CAST(regexp_extract(f[5], '^([+-]?)', 1) || '0' || regexp_extract(f[5], '^[+-]?([0-9]*)', 1) AS INTEGER) AS dep_del15,
             TRY_CAST(regexp_extract(f[6], '^([+-]?)', 1) || '0' || regexp_extract(f[6], '^[+-]?([0-9]*)', 1) AS INTEGER) AS arr_del15
      FROM p WHERE valid)""".format(dec=_DEC)

STREAM_PARSE_MESSAGES_SQL = f"""{_FIELDS}
SELECT * FROM v
"""

STREAM_BAD_MESSAGES_SQL = f"""{_FIELDS}
SELECT topic_partition, msg_offset, value FROM p WHERE NOT valid
"""

STREAM_TOP_AIRPORTS_SQL = f"""{_FIELDS},
e AS (SELECT origin AS airport FROM v UNION ALL SELECT dest FROM v),
c AS (SELECT airport, COUNT(*) AS flights FROM e GROUP BY airport)
SELECT airport, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY flights DESC, airport DESC) AS rank FROM c) WHERE rank <= 10
"""

STREAM_TOP_CARRIERS_SQL = f"""{_FIELDS},
c AS (SELECT unique_carrier AS carrier, 1 - AVG(arr_del15) AS on_time_ratio FROM v GROUP BY unique_carrier)
SELECT carrier, on_time_ratio, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY on_time_ratio DESC, carrier) AS rank FROM c) WHERE rank <= 10
"""


def _group_board_sql(group: str, member: str, flag: str, map_name: str) -> str:
    return f"""{_FIELDS},
c AS (SELECT {group}, {member} AS m, 1 - AVG({flag}) AS ratio FROM v GROUP BY {group}, {member}),
r AS (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY ratio DESC, m) AS rn FROM c)
SELECT {group}, map_from_entries(list(struct_pack(k := m, v := ratio))) AS {map_name}
FROM r WHERE rn <= 10 GROUP BY {group}
"""


STREAM_TOP_CARRIERS_BY_ORIGIN_SQL = _group_board_sql("origin", "unique_carrier", "dep_del15", "airlines")
STREAM_TOP_DESTINATIONS_BY_ORIGIN_SQL = _group_board_sql("origin", "dest", "dep_del15", "airports")
STREAM_TOP_CARRIERS_BY_ROUTE_SQL = _group_board_sql("origin, dest", "unique_carrier", "arr_del15", "airlines")
STREAM_TOP_CARRIERS_BY_ROUTE_DEPARTURE_SQL = _group_board_sql("origin, dest", "unique_carrier", "dep_del15", "airlines")

STREAM_DISTINCT_KEYS_SQL = f"""{_FIELDS}
SELECT (SELECT COUNT(*) FROM v) AS messages,
       (SELECT COUNT(DISTINCT a) FROM (SELECT origin AS a FROM v UNION ALL SELECT dest FROM v)) AS airports,
       (SELECT COUNT(DISTINCT unique_carrier) FROM v) AS carriers,
       (SELECT COUNT(*) FROM (SELECT DISTINCT origin, dest FROM v)) AS routes
"""

STREAM_FLIGHTS_BY_ROUTE_SQL = f"""{_FIELDS}
SELECT origin, dest, COUNT(*) AS flights, COUNT(*) FILTER (WHERE arr_del15 <> 0) AS late_arrivals
FROM v GROUP BY origin, dest
"""

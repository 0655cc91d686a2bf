"""Text extracts of the landed tables, as the downstream jobs and topics read them.

Each extract is one line per row, written as headerless text files that
replace the target folder. Lines are built with built-in string functions;
null fields become empty text but keep their separators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_int, decimal_long
from contrail.operators.cleaning import completed
from contrail.plans import sqltext as q
from contrail.session import work_path
from contrail.sinks.text import write_lines
from contrail.sources.extracts import (
    CARRIER_ARRIVALS_LAYOUT,
    LEGS_LAYOUT,
    PUNCTUALITY_LAYOUT,
    read_extract,
    read_tokenized,
)
from contrail.sources.tables import read_markets, read_ontime


def _join(sep: str, *fields: Column) -> Column:
    return F.array_join(F.array(*[f.cast("string") for f in fields]), sep, "")


def stream_extract(ontime: DataFrame) -> DataFrame:
    """unique_carrier, airline_id, origin, dest, dep_del15, arr_del15 of completed flights."""
    return completed(ontime).select(
        _join("\t", F.col("unique_carrier"), F.col("airline_id"), F.col("origin"), F.col("dest"),
              F.col("t_dep_del15"), F.col("t_arr_del15")).alias("line")
    )


def punctuality_extract(ontime: DataFrame) -> DataFrame:
    """airline_id, origin, dest, dep_del15, arr_del15 of completed flights."""
    return completed(ontime).select(
        _join("\t", F.col("airline_id"), F.col("origin"), F.col("dest"), F.col("t_dep_del15"), F.col("t_arr_del15")).alias("line")
    )


def itinerary_legs_extract(ontime: DataFrame) -> DataFrame:
    """Legs of completed flights: date, carrier, flight, airports, departure, delay, status."""
    return completed(ontime).select(
        _join("\t", F.col("flight_date"), F.col("carrier"), F.col("flight_num"), F.col("origin"), F.col("dest"),
              F.col("crs_dep_time"), F.col("t_arr_delay"), F.col("t_cancelled"), F.col("t_diverted")).alias("line")
    )


def carrier_arrivals_extract(ontime: DataFrame) -> DataFrame:
    """airline_id and arrival flag of every row, uncleaned."""
    return ontime.select(_join("\t", F.col("airline_id"), decimal_int("arr_del15")).alias("line"))


def market_pairs_extract(markets: DataFrame) -> DataFrame:
    """``(origin,dest)`` per market row, codes exactly as stored."""
    return markets.select(F.concat(F.lit("("), _join(",", F.col("origin"), F.col("dest")), F.lit(")")).alias("line"))


def market_passengers_extract(markets: DataFrame) -> DataFrame:
    """``(passengers,origin,dest)`` per market row; unreadable passengers leave the field empty."""
    return markets.select(
        F.concat(F.lit("("), _join(",", decimal_long("passengers"), F.col("origin"), F.col("dest")), F.lit(")")).alias("line")
    )


def status_lines_extract(ontime: DataFrame) -> DataFrame:
    """Flight status joined by ``", "`` with double quotes removed, every row."""
    fields = ["airline_id", "origin", "dest", "dep_del15", "arr_delay_minutes", "cancelled", "diverted"]
    line = _join(", ", *[F.col(c) for c in fields])
    return ontime.select(F.replace(line, F.lit('"'), F.lit("")).alias("line"))


def _export(spark: SparkSession, tables_dir: str, name: str, lines: DataFrame) -> DataFrame:
    path = work_path(spark, "extracts", tables_dir, name)
    write_lines(lines, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_stream_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "stream", stream_extract(read_ontime(spark, tables_dir)))


def export_punctuality_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "punctuality", punctuality_extract(read_ontime(spark, tables_dir)))


def export_itinerary_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "legs", itinerary_legs_extract(read_ontime(spark, tables_dir)))


def export_carrier_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "carrier_arrivals", carrier_arrivals_extract(read_ontime(spark, tables_dir)))


def export_market_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "market_pairs", market_pairs_extract(read_markets(spark, tables_dir)))


def export_market_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "market_passengers", market_passengers_extract(read_markets(spark, tables_dir)))


def export_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "status", status_lines_extract(read_ontime(spark, tables_dir)))


def read_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the punctuality extract of the on-time data, then read it back typed."""
    export_punctuality_extract(spark, tables_dir)
    path = work_path(spark, "extracts", tables_dir, "punctuality")
    return read_extract(spark, path, PUNCTUALITY_LAYOUT)


def read_itinerary_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the legs extract of the on-time data, then read it back typed."""
    export_itinerary_legs(spark, tables_dir)
    return read_extract(spark, work_path(spark, "extracts", tables_dir, "legs"), LEGS_LAYOUT, empty_is_null=True)


def read_carrier_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract of airline ids and arrival flags, then read it back typed."""
    export_carrier_arrivals(spark, tables_dir)
    path = work_path(spark, "extracts", tables_dir, "carrier_arrivals")
    return read_extract(spark, path, CARRIER_ARRIVALS_LAYOUT, empty_is_null=True)


def tokenize_market_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the market passenger lines, then split them into passengers and airports."""
    export_market_passengers(spark, tables_dir)
    return read_tokenized(spark, work_path(spark, "extracts", tables_dir, "market_passengers"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------
_C = q.completed_cte()


def _cat(sep: str, *exprs: str) -> str:
    return f" || '{sep}' || ".join(f"coalesce(CAST({e} AS VARCHAR), '')" for e in exprs)


EXPORT_STREAM_EXTRACT_SQL = f"""
SELECT {_cat(chr(9), 'unique_carrier', 'airline_id', 'origin', 'dest', 't_dep_del15', 't_arr_del15')} AS line FROM ({_C})
"""

EXPORT_PUNCTUALITY_EXTRACT_SQL = f"""
SELECT {_cat(chr(9), 'airline_id', 'origin', 'dest', 't_dep_del15', 't_arr_del15')} AS line FROM ({_C})
"""

EXPORT_ITINERARY_LEGS_SQL = f"""
SELECT {_cat(chr(9), 'flight_date', 'carrier', 'flight_num', 'origin', 'dest', 'crs_dep_time', 't_arr_delay',
             q.num('cancelled'), q.num('diverted'))} AS line FROM ({_C})
"""

EXPORT_CARRIER_ARRIVALS_SQL = f"""
SELECT {_cat(chr(9), 'airline_id', q.num('arr_del15'))} AS line FROM ontime
"""

EXPORT_MARKET_PAIRS_SQL = f"""
SELECT '(' || {_cat(',', 'origin', 'dest')} || ')' AS line FROM markets
"""

EXPORT_MARKET_PASSENGERS_SQL = f"""
SELECT '(' || {_cat(',', q.num('passengers', 'BIGINT'), 'origin', 'dest')} || ')' AS line FROM markets
"""

EXPORT_STATUS_LINES_SQL = f"""
SELECT replace({_cat(', ', 'airline_id', 'origin', 'dest', 'dep_del15', 'arr_delay_minutes', 'cancelled', 'diverted')}, '"', '') AS line
FROM ontime
"""

READ_EXTRACT_FILES_SQL = f"""
SELECT airline_id, origin, dest, t_dep_del15 AS dep_del15, t_arr_del15 AS arr_del15 FROM ({_C})
"""

TOKENIZE_MARKET_LINES_SQL = rf"""
WITH l AS (SELECT '(' || {_cat(',', q.num('passengers', 'BIGINT'), 'origin', 'dest')} || ')' AS line FROM markets),
t AS (SELECT regexp_extract_all(line, '[^ \t,;.?!\-:@\[\](){{}}_*/]+') AS t FROM l)
SELECT TRY_CAST(t[1] AS BIGINT) AS passengers, upper(t[2]) AS origin, upper(t[3]) AS dest
FROM t WHERE len(t) >= 3 AND regexp_full_match(t[1], '[0-9]+')
"""

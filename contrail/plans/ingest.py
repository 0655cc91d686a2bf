"""Landing jobs: validate and type on-time rows, quarantine the rest, de-duplicate, audit load lag.

The flights table is Parquet partitioned by year, so questions about one
year read only that year's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import strict_date
from contrail.operators.cleaning import FLIGHTS_COLUMNS, quarantined_rows, validated_rows
from contrail.plans import sqltext as q
from contrail.scratch import saved
from contrail.session import work_path
from contrail.sinks.text import write_table
from contrail.sources.archives import archive_lines, archive_status, parse_market_lines, parse_ontime_lines, read_archives
from contrail.sources.tables import ARCHIVES, MARKET_ARCHIVES, read_ontime, read_table

ARCHIVE_FLIGHT_COLUMNS = (
    "path", "flight_date", "unique_carrier", "airline_id", "carrier", "flight_num", "origin", "dest",
    "crs_dep_time", "dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled", "diverted",
)

DEDUP_COLUMNS = (
    "flight_date", "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num", "origin",
    "origin_city_name", "dest", "dest_city_name", "crs_dep_time", "dep_time", "dep_delay", "dep_del15",
    "crs_arr_time", "arr_time", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled",
    "cancellation_code", "diverted", "distance",
)

# Records compared by one task, and the most tasks: rows for up to 200 go straight
# to files by Spark's default settings, rows for more are first held in memory.
RECORDS_PER_TASK, MOST_TASKS = 100_000, 200


def flights_table_path(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, "tables", tables_dir, "flights")


def quarantine_table_path(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, "tables", tables_dir, "quarantine")


def load_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed flights table by year; rows that fail validation go to partitions of their own.

    One validation and one write serve both. Readers of the flights skip the rejected partitions.
    """
    rows = validated_rows(read_ontime(spark, tables_dir))
    table = write_table(rows, flights_table_path(spark, tables_dir), partition_by=["rejected", "year"])
    return table.where("NOT rejected").select(*FLIGHTS_COLUMNS)


def quarantine_ontime_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows failing validation, each with its first failing check, and return them."""
    return write_table(quarantined_rows(read_ontime(spark, tables_dir)), quarantine_table_path(spark, tables_dir))


def deduplicate_ontime(ontime: DataFrame) -> DataFrame:
    """One row per delivered record (equal in all columns but loaded_at), first load time kept.

    Grouping treats nulls as equal. Nearly all records differ, so rows go to
    their record's task before anything is grouped; a task that reads a large
    file would otherwise hold all its records in memory.
    """
    tasks = min(ontime.count() // RECORDS_PER_TASK + 1, MOST_TASKS)
    return ontime.repartition(tasks, *DEDUP_COLUMNS).groupBy(*DEDUP_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )


def ontime_late_loads_by_month(ontime: DataFrame, late_days: int = 60) -> DataFrame:
    """Rows landed, rows landed at least ``late_days`` after the month ended, and the longest lag."""
    day = strict_date("flight_date")
    month_end = F.add_months(F.trunc(day, "month"), 1).cast("timestamp_ntz")
    lag = F.expr("timestampdiff(MICROSECOND, month_end, loaded_at)")
    rows = ontime.select(F.date_format(day, "yyyy-MM").alias("month"), month_end.alias("month_end"), "loaded_at").where(
        F.col("month").isNotNull()
    )
    day_us = 86_400_000_000
    return rows.select("month", lag.alias("lag")).groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("lag") >= late_days * day_us).alias("late_rows"),
        F.floor(F.max("lag") / day_us).cast("int").alias("max_lag_days"),
    )


def _ingest_archives(spark: SparkSession, tables_dir: str, source: str, name: str, parse, partition_by=None) -> DataFrame:
    """Store the parsed records of intact archives, and beside them the status of the damaged ones."""
    contents = saved(read_archives(read_table(spark, tables_dir, source)))
    damaged = archive_status(contents).where("NOT ok")
    write_table(damaged, work_path(spark, "tables", tables_dir, f"{name}_failures"))
    return write_table(parse(archive_lines(contents)), work_path(spark, "tables", tables_dir, name), partition_by)


def ingest_ontime_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every intact zip delivery into typed flight rows, written by year.

    Damaged archives are skipped as a whole and listed in the table of failed deliveries.
    """

    def parse(lines: DataFrame) -> DataFrame:
        return parse_ontime_lines(lines).withColumn("year", F.year("flight_date"))

    return _ingest_archives(spark, tables_dir, ARCHIVES, "archive_flights", parse, ["year"]).select(*ARCHIVE_FLIGHT_COLUMNS)


def ingest_market_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every intact zip delivery of passenger traffic into typed market rows."""
    return _ingest_archives(spark, tables_dir, MARKET_ARCHIVES, "archive_markets", parse_market_lines)


def audit_ontime_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered archive: readable or not, its CSV members and record lines."""
    return archive_status(read_archives(read_table(spark, tables_dir, ARCHIVES)))


def deduplicate_ontime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_ontime(read_ontime(spark, tables_dir))


def ontime_late_loads_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontime_late_loads_by_month(read_ontime(spark, tables_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_NUMERIC = ("dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled", "diverted")
_BAD_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))" for c in _NUMERIC
)
_REASON = f"""CASE WHEN {q.ymd('flight_date')} IS NULL THEN 'bad_date'
            WHEN {q.hhmm('crs_dep_time')} IS NULL THEN 'bad_time'
            WHEN {_BAD_NUMBER} THEN 'bad_number' END"""

QUARANTINE_ONTIME_ROWS_SQL = f"""
SELECT * FROM (SELECT flight_date, unique_carrier, carrier, flight_num, origin, dest, crs_dep_time, loaded_at,
                      {_REASON} AS reason FROM ontime) WHERE reason IS NOT NULL
"""

LOAD_ONTIME_SQL = f"""
SELECT {q.ymd('flight_date')} AS flight_date, CAST(year({q.ymd('flight_date')}) AS INTEGER) AS year,
       unique_carrier, airline_id, carrier, tail_num, flight_num, origin, dest, {q.hhmm('crs_dep_time')} AS crs_dep_time,
       {', '.join(f"{q.num(c)} AS {c}" for c in _NUMERIC)}, loaded_at
FROM ontime WHERE ({_REASON}) IS NULL
"""

DEDUPLICATE_ONTIME_SQL = f"""
SELECT {', '.join(DEDUP_COLUMNS)}, MIN(loaded_at) AS loaded_at, COUNT(*) AS copies
FROM ontime GROUP BY ALL
"""

ONTIME_LATE_LOADS_BY_MONTH_SQL = f"""
WITH t AS (SELECT {q.ymd('flight_date')} AS d, loaded_at FROM ontime),
u AS (SELECT strftime(d, '%Y-%m') AS month,
             date_diff('microsecond', CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP), loaded_at) AS lag
      FROM t WHERE d IS NOT NULL)
SELECT month, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE lag >= 60 * 86400000000) AS late_rows,
       CAST(floor(MAX(lag) / 86400000000) AS INTEGER) AS max_lag_days
FROM u GROUP BY month
"""

"""Readers for the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sinks.files import is_folder

ONTIME = "ontime"
MARKETS = "markets"
ARCHIVES = "ontime_archives"
MARKET_ARCHIVES = "market_archives"
MESSAGES = "flight_messages"
LOOKUPS = "lookup_requests"
REPORTS = "flight_reports"
TRIPS = "trip_requests"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, **options: str) -> DataFrame:
    """Stream one landed table as it lies, without a copy.

    ``options`` go to the file source; ``maxBytesPerTrigger`` bounds a micro-batch.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(**options)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source watches folders, so a table of one file is picked out of its folder.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_ontime(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ONTIME)


def read_markets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MARKETS)
